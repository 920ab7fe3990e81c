"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from quayline.operators.hot_keys import find_hot_keys, get_shuffle_partitions


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup DataFrame with one or a few rows per key, using null-safe equality.

    AQE's skew join optimization applies only if both sides come directly from a shuffle. A regular
    join to an aggregate on the same keys reuses the aggregate's partitioning, which disables it.
    The null-safe condition hashes differently, forcing a separate shuffle on each side.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot: Sequence | None = None,
    hot_in_other: Sequence = (),
) -> DataFrame:
    """Run an inner or left join with salted hot keys, for when ``df`` cannot be pre-aggregated.

    Rows with a ``hot`` key (detected by ``find_hot_keys`` by default) are distributed across salt
    buckets, and their matches in ``other_df`` are replicated to every bucket. In an inner join, keys
    listed only in ``hot_in_other`` are salted with the sides reversed.
    """
    hot = find_hot_keys(df, key) if hot is None else list(hot)
    hot_in_other = [
        value for value in hot_in_other if value not in hot and how == "inner"
    ]
    if not hot and not hot_in_other:
        return df.join(other_df, key, how)
    left_df = _with_salt(df, key, hot, hot_in_other)
    right_df = _with_salt(other_df, key, hot_in_other, hot)
    return left_df.join(right_df, [key, "_salt"], how).drop("_salt")


def _with_salt(
    df: DataFrame, key: str, salted_keys: list, replicated_keys: list
) -> DataFrame:
    num_salts = 4 * get_shuffle_partitions(df)
    # The partition id spreads out identical rows and, unlike a random salt, is stable across retries.
    row_salt = when(
        col(key).isin(salted_keys),
        pmod(F.hash(*df.columns, spark_partition_id()), num_salts),
    )
    all_salts = sequence(lit(0), lit(num_salts - 1))
    salts = when(col(key).isin(replicated_keys), all_salts).otherwise(
        array(row_salt.otherwise(0))
    )
    return df.withColumn(
        "_salt", explode(salts) if replicated_keys else row_salt.otherwise(0)
    )
