"""Skew-tolerant ``lag`` and ``row_number`` for keys that are too large for one task.

A regular window sends all rows for a key to one task. These functions split each key's rows into
ordered slices and evaluate the window within each slice. Only one row per slice is then grouped by
key to propagate the result across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    last,
    row_number,
    spark_partition_id,
    when,
)

from quayline.operators.hot_keys import find_hot_keys, route_hot_keys
from quayline.operators.reuse import materialize


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add a ``slice`` id that is non-decreasing along ``order_by`` per key.

    Range boundaries are sampled from the data, so no slice exceeds one shuffle partition regardless
    of skew in keys or time. Rows that tie on all sort columns are split by input partition id.
    """
    return (
        df.withColumn("slice", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "slice")
        .withColumn("slice", spark_partition_id())
    )


def with_previous(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each key as ``output_col``, and drop ``slice``.

    ``slice`` must be non-null and non-decreasing along ``order_by``, such as a time bucket or the
    output of ``with_range_slices``.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_lag_df = sliced_df.withColumns(
        {
            output_col: lag(value_col).over(slice_window),
            "_opens_slice": row_number().over(slice_window) == 1,
            "_slice_end": last(value_col).over(full_slice_window),
        }
    )
    # The first rows of a key's slices share a window partition; other rows remain partitioned by slice.
    boundary_window = Window.partitionBy(
        *keys, expr("IF(_opens_slice, NULL, slice)")
    ).orderBy("slice")
    previous_value = when(
        col("_opens_slice"), lag("_slice_end").over(boundary_window)
    ).otherwise(col(output_col))
    return local_lag_df.withColumn(output_col, previous_value).drop(
        "slice", "_opens_slice", "_slice_end"
    )


def lag_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a lag column like ``with_previous``, for unsliced input that is cheap to rescan.

    Only rows with a hot value in the first key column are sliced; the rest use a regular window.
    """
    previous_value = lag(value_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    return route_hot_keys(
        df,
        keys[0],
        find_hot_keys(df, keys[0]),
        whole=lambda regular_df: regular_df.withColumn(output_col, previous_value),
        sliced=lambda hot_df: with_previous(
            with_range_slices(hot_df, keys, order_by),
            keys,
            order_by,
            value_col,
            output_col,
        ),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_by``. The keys must not be null."""
    # Materialize the slices so that both reads see the same range boundaries.
    sliced_df = materialize(with_range_slices(df, keys, order_by), "slices")
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - col("count")
    offsets_df = (
        sliced_df.groupBy(*keys, "slice")
        .count()
        .select(*keys, "slice", preceding_count.alias("_offset"))
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    return (
        sliced_df.join(offsets_df, [*keys, "slice"])
        .withColumn(output_col, col("_offset") + row_number().over(slice_window))
        .drop("slice", "_offset")
    )
