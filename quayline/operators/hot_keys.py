"""Detect hot keys so that only skewed keys incur the cost of being split across tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

# Maximum number of items that Spark's frequency sketch can track.
_MAX_SKETCH_SIZE = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that have more rows than an average shuffle partition.

    Scans the key column once using a bounded-size frequency sketch. The estimate only affects how
    work is distributed, never the query result.
    """
    num_partitions = get_shuffle_partitions(df)
    sketch_size = min(max(10_000, 10 * num_partitions), _MAX_SKETCH_SIZE)
    # Fewer than num_partitions keys can exceed the average partition size, which bounds k.
    top_k_expr = (
        f"approx_top_k(`{key}`, {min(num_partitions, sketch_size)}, {sketch_size})"
    )
    total_rows, top_keys = df.selectExpr("count(*)", top_k_expr).first()
    avg_partition_rows = total_rows / num_partitions
    return [
        value
        for value, count in top_keys
        if value is not None and count > avg_partition_rows
    ]


def route_hot_keys(
    df: DataFrame, key: str, hot_keys: list, whole: Transform, sliced: Transform
) -> DataFrame:
    """Apply ``sliced`` to rows with ``hot_keys`` and the equivalent ``whole`` to the rest, then union them."""
    if not hot_keys:
        return whole(df)
    is_hot = col(key).isin(hot_keys)
    return whole(df.filter(~is_hot | isnull(key))).unionByName(
        sliced(df.filter(is_hot))
    )
