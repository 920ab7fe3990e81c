"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with nulls sorting lowest.

    The remaining columns break ties from left to right, so the result is independent of input
    order. Using an aggregate instead of a window allows map-side partial aggregation, however many
    versions a key has, and supports streaming. Additional ``aggregates`` are computed per key and
    appended as columns.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest"), *aggregates
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return aggregated_df.select(*columns, *aggregated_df.columns[len(keys) + 1 :])


def latest_or_rejected(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_valid: Column
) -> DataFrame:
    """Return the latest valid row per key, plus all invalid rows. ``order_by`` must be unique.

    This lets a load and its rejected-rows report share one scan of the input, persisting only this
    much smaller result.
    """
    flagged_df = df.withColumn("_reject", when(~is_valid, struct(*order_by)))
    return latest_per_key(flagged_df, [*keys, "_reject"], order_by).drop("_reject")
