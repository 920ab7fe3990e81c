"""Detect and repair drift between the source answers and the warehouse replica."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when, xxhash64

from quayline.functions.dates import is_on_any_day
from quayline.operators.checks import DataQualityError
from quayline.operators.loads import replace_groups, replace_where
from quayline.operators.reuse import cached, materialize
from quayline.plans.nps.answers import ANSWER_COLUMNS, created_day
from quayline.sources.tables import Table


def diff_replica(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return mismatched ids, classified as 'missing', 'deleted' (at the source), 'changed' or 'repeated'."""
    counts_by_id = (
        _count_rows_by_side(_union_source_and_stored(source, replica))
        .groupBy("id")
        .agg(
            F.sum("in_source").alias("source_rows"),
            F.sum("in_stored").alias("stored_rows"),
            expr("sum(IF(in_source > 0, in_stored, 0)) AS equal_rows"),
        )
    )
    return counts_by_id.selectExpr(
        "id",
        """CASE WHEN stored_rows = 0 THEN 'missing'
                WHEN source_rows = 0 THEN 'deleted'
                WHEN equal_rows = 0 THEN 'changed'
                WHEN stored_rows > 1 THEN 'repeated' END AS problem""",
        "stored_rows",
        "equal_rows",
    ).filter("problem IS NOT NULL")


def find_drifted_days(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the creation days on which source and replica differ, shuffling only aggregates.

    Compares row counts and sums of 64-bit row hashes per day. The hash function skips nulls, so a
    null flag for each column is included in its input.
    """
    null_flags = [isnull(name) for name in ANSWER_COLUMNS]
    row_hash = xxhash64(*ANSWER_COLUMNS, *null_flags).cast("decimal(28, 0)")
    in_source = col("in_source")
    return (
        _union_source_and_stored(source, replica)
        .groupBy(created_day())
        .agg(
            F.sum(when(in_source, 1).otherwise(-1)).alias("row_balance"),
            F.sum(when(in_source, row_hash).otherwise(-row_hash)).alias("hash_balance"),
        )
        .filter("row_balance <> 0 OR hash_balance <> 0")
        .select("created_day")
    )


def repair_drifted_days(source: DataFrame, target: Table) -> DataFrame:
    """Reload drifted days from the source and return per-day counts of the changes.

    If the target is partitioned by day, other partitions are not rewritten.
    """
    replica = target.read()
    # Safe to collect: at most one row per calendar day.
    drifted_days = [day for (day,) in find_drifted_days(source, replica).collect()]
    is_drifted = is_on_any_day("created_at", drifted_days)
    reloaded = materialize(source.filter(is_drifted), "reloaded-days")
    if drifted_days:
        replace_where(target, reloaded, is_drifted)
    return (
        _count_rows_by_side(
            _union_source_and_stored(reloaded, replica.filter(is_drifted))
        )
        .groupBy(created_day())
        .agg(
            F.sum("in_stored").alias("rows_before"),
            F.sum("in_source").alias("rows_after"),
            expr("sum(greatest(in_stored - in_source, 0)) AS rows_removed"),
            expr("sum(greatest(in_source - in_stored, 0)) AS rows_added"),
        )
    )


def apply_deletes(
    source: DataFrame, target: Table, largest_share: float | None = None
) -> DataFrame:
    """Propagate hard deletes from the source, which a daily upsert cannot detect.

    Only ids are read from the source. Set ``largest_share`` to guard against an incomplete source:
    the job then raises ``DataQualityError`` instead of deleting more than that fraction of the rows.
    """
    pinned_target = target.pinned()
    replica = pinned_target.read()
    with cached(
        replica.groupBy("id").count().join(source.select("id"), "id", "left_anti")
    ) as deleted_ids:
        delete_count = deleted_ids.agg(F.sum("count")).first()[0] or 0
        total_count = replica.count()
        if largest_share is not None and delete_count > largest_share * total_count:
            raise DataQualityError(
                f"the source lacks {delete_count} of {total_count} stored rows"
            )
        if delete_count:
            replace_groups(pinned_target, replica.limit(0), deleted_ids.select("id"))
    return target.read()


def _union_source_and_stored(source: DataFrame, replica: DataFrame) -> DataFrame:
    return source.selectExpr(*ANSWER_COLUMNS, "true AS in_source").unionByName(
        replica.selectExpr(*ANSWER_COLUMNS, "false AS in_source")
    )


def _count_rows_by_side(combined: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in the source and in the replica."""
    return combined.groupBy(*ANSWER_COLUMNS).agg(
        expr("count_if(NOT in_source) AS in_stored"),
        expr("count_if(in_source) AS in_source"),
    )
