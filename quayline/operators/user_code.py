"""Run user-supplied Python functions or SQL queries against a table."""

from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from quayline.functions.dates import timestamp_literal
from quayline.sources.tables import Table


def map_values(
    df: DataFrame,
    func: Callable[[Any], Any],
    column: str,
    result_type: str,
    output_column: str,
) -> DataFrame:
    """Add ``func(value)`` as ``output_column``. Nulls are preserved and never passed to ``func``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def map_udf(values: pa.Array) -> pa.Array:
        results = [
            None if value is None else func(value)
            for value in _to_python_values(values)
        ]
        return pa.array(results, arrow_type)

    return df.withColumn(output_column, map_udf(column))


def expand_documents(
    documents: DataFrame,
    func: Callable[[Any], Iterable[tuple]],
    column: str,
    schema: str,
) -> DataFrame:
    """Expand ``column`` into the rows that ``func`` returns as tuples in ``schema`` field order.

    If ``func`` raises or returns rows that don't match the schema, the document produces a single
    row of nulls with ``failed`` set to true. Other documents are unaffected.
    """
    result_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(result_type)

    def try_expand(document: Any) -> list | None:
        with suppress(Exception):
            return list(func(document))

    def to_arrow_array(results: list) -> pa.Array:
        """Convert results in bulk, bisecting on failure to isolate and null out schema mismatches."""
        with suppress(pa.ArrowException, TypeError, ValueError, OverflowError):
            return pa.array(results, arrow_type)
        if len(results) == 1:
            return pa.nulls(1, arrow_type)
        middle = len(results) // 2
        return pa.concat_arrays(
            [to_arrow_array(results[:middle]), to_arrow_array(results[middle:])]
        )

    @arrow_udf(result_type)
    def expand_udf(batch: pa.Array) -> pa.Array:
        return to_arrow_array([try_expand(document) for document in batch.to_pylist()])

    expanded = documents.withColumn("_rows", expand_udf(column)).drop(column)
    flattened = expanded.selectExpr(
        "*", "inline(coalesce(_rows, array(NULL)))", "_rows IS NULL AS failed"
    )
    return flattened.drop("_rows")


def snapshot_query(
    query: str, parameters: Mapping[str, Any], snapshot: Table
) -> DataFrame:
    """Overwrite ``snapshot`` with the result and schema of a parameterized query.

    Use ``:name`` for a value and ``IDENTIFIER(:name)`` for a table or column. Spark binds both
    after parsing, which prevents SQL injection through parameters.
    """
    arguments = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    snapshot.recreate(snapshot.spark.sql(query, args=arguments))
    return snapshot.read()


def _to_python_values(values: pa.Array) -> list:
    """Convert to a list, using NumPy for dates and naive datetimes (same values, much faster)."""
    if values.type in (pa.timestamp("us"), pa.date32()):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()
