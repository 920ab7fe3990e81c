"""Helpers shared by the tests."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quayline.sources.datasets import SCHEMAS, dataset_path
from quayline.sources.tables import Table

at = datetime.fromisoformat


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = dataset_path(folder, name)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, within floating-point tolerance."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()

    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values()))
        for table in (result_df.toArrow(), expected)
    )
    extra = _sort_rows(actual_rows - expected_rows)
    missing = _sort_rows(expected_rows - actual_rows)
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"


def _sort_rows(rows: Counter) -> list[tuple]:
    def non_floats_first_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted(rows.elements(), key=non_floats_first_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(table: Table, partition: str | None = None) -> set[str]:
    return set(table.read(partition and [partition]).inputFiles())


@contextmanager
def rows_read_from(spark: SparkSession, table_name: str) -> Iterator[Accumulator]:
    """Yield an accumulator that counts rows scanned from the table's files within the context."""
    row_count = spark.sparkContext.accumulator(0)
    original_scan = Table._scan
    count_row_udf = udf(
        lambda: row_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def scan_and_count(table: Table, reader, paths: list[str]) -> DataFrame:
        df = original_scan(table, reader, paths)
        return (
            df.where(count_row_udf()) if table.path.endswith(f"/{table_name}") else df
        )

    with mock.patch.object(Table, "_scan", scan_and_count):
        yield row_count


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_before_publishing(table_name: str) -> Iterator[None]:
    """Fail the table's loads after writing files but before publishing, and assert that the block raises."""
    original_publish = Table._publish

    def publish_or_crash(table: Table, manifest) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedCrash("crashed on purpose")
        original_publish(table, manifest)

    with (
        mock.patch.object(Table, "_publish", publish_or_crash),
        pytest.raises(Exception, match="crashed on purpose"),
    ):
        yield


def make_response_body(*temperatures: float, first_day: int = 0) -> str:
    """Build a synthetic response with one daily entry per temperature, starting `first_day` days after 1970-01-01."""
    daily = [
        {"dt": 86400 * day, "temp": {"day": temp, "min": temp - 1, "max": temp + 1}}
        for day, temp in enumerate(temperatures, first_day)
    ]
    return json.dumps({"daily": daily})
