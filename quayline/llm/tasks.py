"""Run vectorized code in Spark's Python workers, with memory usage independent of the batch size."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayline.llm.arrays import lengths_to_offsets, row_sums, run_offsets

# Intermediate arrays use tens of bytes per byte of input text.
_SLICE_BYTES = 2 << 20
_BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits small rows. Batches of full documents would use hundreds of megabytes of
    off-heap memory per task, in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``_SLICE_BYTES``, without splitting any value."""
    boundaries = run_offsets(
        lengths_to_offsets(_byte_sizes(values))[:-1] // _SLICE_BYTES
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray | list]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of ``source`` values.

    Only ``source`` is serialized to Python, so Spark can still prune the other columns.
    """
    limit_arrow_batch_size(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(batch):
                columns = compute_fn(batch[batch_slice])
                arrays = [
                    _to_arrow_array(columns[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in the inline generator so it is evaluated once, however many filters use its results.
    return rows.drop(*result_type.names).select(
        "*", inline(array(compute_columns(source)))
    )


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Broadcast the ``build`` factory and return a function that tasks call to get its result.

    Each worker builds the value on first use and reuses it across tasks, including any internal caches.
    """
    broadcast_state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "value" not in state:
            state["value"] = pickle.loads(state["build"])()
        return state["value"]

    return get_or_create


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        if pa.types.is_primitive(values.type.value_type):
            return lengths * values.type.value_type.byte_width
        return row_sums(_byte_sizes(values.flatten()), lengths_to_offsets(lengths))
    return pc.binary_length(values).fill_null(0).to_numpy()


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
