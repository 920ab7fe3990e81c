"""Incrementally maintained exact distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number, struct, when

from quayline.operators.hot_keys import get_shuffle_partitions
from quayline.operators.joins import lookup_join
from quayline.operators.loads import (
    append_missing,
    read_matching_partitions,
    replace_groups,
)
from quayline.operators.reuse import cached
from quayline.sources.tables import Table


def update_distinct_counts(
    df: DataFrame,
    state_table: Table,
    counts_table: Table,
    group_by: Sequence[str],
    *aggregates: Column,
) -> None:
    """Add new distinct rows to ``state_table`` and recompute the affected groups in ``counts_table``.

    Distinct counts are not additive, so the counted rows are stored, partitioned by a function of
    the group key. One scan of the affected partitions yields both the counts and the incoming rows
    that already exist. Other partitions are not read and other groups are not recomputed. The update
    is idempotent and safe to retry after a partial failure.
    """
    state_table = state_table.pinned()
    counts_table = counts_table.pinned()
    with (
        cached(df.select(state_table.schema.names).distinct()) as incoming_df,
        cached(incoming_df.select(*group_by).distinct()) as groups_df,
    ):
        existing_df = lookup_join(
            read_matching_partitions(state_table, groups_df),
            groups_df,
            group_by,
            "left_semi",
        )
        # Each duplicate forms its own group, which both identifies it and excludes it from the counts.
        combined_df = _with_duplicate_marker(existing_df.union(incoming_df))
        with cached(
            combined_df.groupBy(*group_by, "_repeat").agg(*aggregates)
        ) as aggregated_df:
            replace_groups(
                counts_table, aggregated_df.filter("_repeat IS NULL"), groups_df
            )
            append_missing(
                state_table,
                incoming_df,
                present=aggregated_df.filter("_repeat IS NOT NULL").select("_repeat.*"),
            )


def _with_duplicate_marker(df: DataFrame) -> DataFrame:
    """Add ``_repeat``: null for a row's first occurrence, and the row as a struct for its duplicates."""
    duplicate_window = Window.partitionBy(df.columns).orderBy(lit(0))
    duplicate_marker = when(row_number().over(duplicate_window) > 1, struct(df.columns))
    # Partition by all columns to avoid key skew. Each task both sorts and aggregates, so double the partitions.
    return df.repartition(2 * get_shuffle_partitions(df), *df.columns).withColumn(
        "_repeat", duplicate_marker
    )
