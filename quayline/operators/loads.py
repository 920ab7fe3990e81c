"""Atomic, idempotent load strategies."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import IntegralType

from quayline.operators.checks import has_rows, unique
from quayline.operators.conform import conform_to_schema
from quayline.operators.joins import lookup_join
from quayline.operators.latest import latest_per_key
from quayline.operators.reuse import cached, materialize, stable_snapshot
from quayline.operators.upkeep import compact_fragmented_partitions
from quayline.sources.tables import Table


def full_refresh(
    target: Table, df: DataFrame, *, keys: Sequence[str] = (), allow_empty: bool = False
) -> None:
    """Overwrite the target with ``df``.

    The target is left unchanged if the batch is empty (unless ``allow_empty`` is set), has duplicate
    ``keys``, or fails to write.
    """
    checks = [] if allow_empty else [has_rows]
    if keys:
        checks.append(unique(*keys))
    target.replace(df, checks=checks, unique_by=keys)


def append_missing(
    target: Table, df: DataFrame, present: DataFrame | None = None
) -> None:
    """Append the rows of ``df`` that are not yet in the target. ``df`` must already be deduplicated.

    Only the partitions that ``df`` maps to are read. A caller that has already read them should pass
    its pinned target and, as ``present``, the rows of ``df`` that it found there.
    """
    target = target.pinned()
    with cached(df):
        existing_df = (
            read_matching_partitions(target, df) if present is None else present
        )
        target.append(lookup_join(df, existing_df, target.schema.names, "left_anti"))
    compact_fragmented_partitions(target.unpinned())


def read_matching_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Read the partitions that ``df`` maps to, or the whole table if it is unpartitioned."""
    return table.read(table.partitions_of(df) if table.is_partitioned() else None)


def replace_where(target: Table, df: DataFrame, condition: Column) -> None:
    """Replace existing rows that match ``condition`` with ``df``, whose rows should also match it."""
    target = target.pinned()
    incoming_df = conform_to_schema(df, target.schema)
    affected_partitions = None
    if target.is_partitioned():
        affected_partitions = target.partitions_of(
            target.read().filter(condition).union(incoming_df)
        )
    retained_df = target.read(affected_partitions).filter(
        ~coalesce(condition, lit(False))
    )
    target.replace(retained_df.union(incoming_df), partitions=affected_partitions)


def replace_groups(target: Table, df: DataFrame, groups_df: DataFrame) -> None:
    """Delete the given groups and insert ``df``, which may be empty. Other groups are unchanged.

    ``groups_df`` has one row per group to replace and contains only the group key columns.
    """
    target = target.pinned()
    incoming_df = conform_to_schema(df, target.schema)
    affected_partitions = _find_affected_partitions(target, incoming_df, groups_df)
    retained_df = lookup_join(
        target.read(affected_partitions), groups_df, groups_df.columns, "left_anti"
    )
    target.replace(retained_df.union(incoming_df), partitions=affected_partitions)


def upsert(
    target: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    *,
    batch_order: Sequence[str] = (),
    notes: Mapping | None = None,
) -> None:
    """Merge the batch into the target, keeping one row per key as chosen by ``merge_latest_versions``.

    Existing rows are compared only if their key is in the batch or duplicated in the target. Only
    partitions that contain or receive such a key are rewritten.
    """
    target = target.pinned()
    if not (target.is_partitioned() or target.is_unique_by(keys)):
        # Any key may have duplicates and the whole table must be rewritten, so a single pass is cheapest.
        merged_df = merge_latest_versions(
            target.read(), batch_df, keys, version_cols, batch_order
        )
        target.replace(merged_df, unique_by=keys, notes=notes)
        return
    with stable_snapshot(batch_df) as incoming_df, cached(
        _get_keys_to_merge(target, incoming_df, keys)
    ) as merge_keys_df:
        affected_partitions = _find_affected_partitions(
            target, incoming_df, merge_keys_df
        )
        existing_df = target.read(affected_partitions)
        matched_df = lookup_join(existing_df, merge_keys_df, keys, "left_semi")
        merged_df = lookup_join(existing_df, merge_keys_df, keys, "left_anti").union(
            merge_latest_versions(
                matched_df, incoming_df, keys, version_cols, batch_order
            )
        )
        target.replace(
            merged_df, partitions=affected_partitions, unique_by=keys, notes=notes
        )


def upsert_with_outcomes(
    target: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    batch_order: Sequence[str] = (),
) -> DataFrame:
    """Upsert, and return the target's rows with an ``outcome``: 'inserted', 'replaced' or 'kept'.

    One aggregation computes both the latest row and its outcome, so the target is shuffled by key once.
    """
    target = target.pinned()
    outcome = (
        when(bool_and("_incoming"), "inserted")
        .when(F.max(struct(*version_cols, "_incoming"))["_incoming"], "replaced")
        .otherwise("kept")
    )
    merged_df = merge_latest_versions(
        target.read(),
        batch_df,
        keys,
        version_cols,
        batch_order,
        outcome.alias("outcome"),
    )
    merged_df = materialize(merged_df, "outcomes")
    if target.is_partitioned() and target.is_unique_by(keys):
        upsert(target, merged_df.filter("outcome <> 'kept'"), keys, version_cols)
    else:
        target.replace(merged_df, unique_by=keys)
    return merged_df


def deduplicate_table(
    target: Table, keys: Sequence[str], version_cols: Sequence[str]
) -> None:
    """Deduplicate by upserting an empty batch. A table known to be unique by ``keys`` is not read."""
    if not target.is_unique_by(keys):
        upsert(target, target.read().limit(0), keys, version_cols)


def merge_latest_versions(
    existing_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    batch_order: Sequence[str] = (),
    *aggregates: Column,
) -> DataFrame:
    """Union existing and incoming rows and keep the row with the greatest ``version_cols`` per key.

    Null versions sort lowest. Ties prefer incoming rows, then the greatest ``batch_order`` columns
    (required only in the batch), then the greatest remaining values. Additional per-key
    ``aggregates`` may reference the ``_incoming`` flag.
    """
    incoming_df = batch_df.select(*dict.fromkeys([*existing_df.columns, *batch_order]))
    combined_df = existing_df.withColumn("_incoming", lit(False)).unionByName(
        incoming_df.withColumn("_incoming", lit(True)), allowMissingColumns=True
    )
    latest_df = latest_per_key(
        combined_df, keys, [*version_cols, "_incoming", *batch_order], *aggregates
    )
    return latest_df.drop(*combined_df.columns[len(existing_df.columns) :])


def clone_table(source: Table, target: Table) -> None:
    """Recreate ``target`` as a deep clone of ``source``, with the same schema, defaults, partitioning and data."""
    target.recreate(source.read(), source.schema, source.partition_by)


def _get_keys_to_merge(
    target: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch's distinct keys plus any keys duplicated in the target, e.g. after an append."""
    merge_keys_df = batch_df.select(*keys)
    if not target.is_unique_by(keys):
        merge_keys_df = merge_keys_df.union(
            target.read().groupBy(*keys).count().filter("count > 1").select(*keys)
        )
    return merge_keys_df.distinct()


def _find_affected_partitions(
    target: Table, incoming_df: DataFrame, keys: DataFrame
) -> list[str] | None:
    """Return the partitions that contain any of ``keys`` or will receive rows, or None if unpartitioned.

    The target's key columns are scanned only if a key can move between partitions.
    """
    if not target.is_partitioned():
        return None
    partition_identifiers = set(re.findall(r"\w+", target.partition_by.lower()))
    if all(
        name in keys.columns
        for name in target.schema.names
        if name.lower() in partition_identifiers
    ):
        return target.partitions_of(keys)
    matched_df = lookup_join(
        _filter_by_key_range(target.read(), keys), keys, keys.columns, "left_semi"
    )
    return target.partitions_of(
        matched_df.unionByName(incoming_df, allowMissingColumns=True)
    )


def _filter_by_key_range(existing_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to the first key column's min/max range, if it is an integer, to enable Parquet data skipping."""
    key_field = keys.schema[0]
    if not isinstance(key_field.dataType, IntegralType):
        return existing_df
    min_key, max_key = keys.agg(F.min(key_field.name), F.max(key_field.name)).first()
    return existing_df.filter(
        col(key_field.name).between(min_key, max_key) | isnull(key_field.name)
    )
