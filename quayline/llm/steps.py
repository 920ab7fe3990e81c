"""Intermediate tables and skew-aware joins for multi-stage jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayline.operators.hot_keys import get_shuffle_partitions
from quayline.sources.folders import Folder, new_work_folder

Materializer = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES = 16 << 20

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_ROWS_PER_SALT = 64


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared work folder and read them back, for results that outlive a call."""
    return write_table(rows, new_work_folder(rows.sparkSession, label))


@contextmanager
def scratch_tables(rows: DataFrame, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, which are deleted on exit."""
    parent, _, name = new_work_folder(rows.sparkSession, label).rpartition("/")
    try:
        yield lambda df: write_table(df, f"{parent}/{name}/{uuid.uuid4().hex}")
    finally:
        Folder(rows.sparkSession, parent).remove(name)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Shuffle files are cleaned up immediately, as no retry needs them."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a helper column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with one row per ``key``, salting the hot keys.

    The table's ``count_col`` holds the number of rows with each key. A key with more than a quarter of
    an average partition's rows is salted with a hash of ``salt_by``. There are at most four times as
    many hot keys as shuffle partitions, which bounds the size of the broadcast hot-key list.
    """
    total_rows = table.agg(F.sum(count_col)).first()[0] or 0
    rows_per_salt = max(
        total_rows // (4 * get_shuffle_partitions(rows)) + 1, _LEAST_ROWS_PER_SALT
    )
    salt_col = unique_column_name("salt", rows, table)
    n_salts = greatest(ceil(col(count_col) / rows_per_salt), lit(1))
    hot_keys = table.filter(col(count_col) > rows_per_salt).select(
        key, n_salts.alias(salt_col)
    )
    salted_rows = rows.join(broadcast(hot_keys), key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), coalesce(salt_col, lit(1)))
    )
    replicated_table = table.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_table, [key, salt_col], how).drop(salt_col)


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    row_bytes: Column,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``table`` to avoid shuffling ``rows``, falling back to ``salted_join`` if it is too large."""
    if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, count_col, salt_by, how)
