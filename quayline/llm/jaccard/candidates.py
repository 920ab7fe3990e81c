"""Generate candidates by allocating each set's probe units to the shortest posting lists."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    struct,
)

from quayline.llm.arrays import owners, concat_ranges, row_sums, run_offsets
from quayline.llm.jaccard.partition import (
    NEIGHBOURHOOD_POSTING,
    SUBSET_POSTING,
    Segments,
    JaccardThreshold,
)
from quayline.llm.jaccard.postings import (
    group_by_range,
    find_matching_postings,
    estimate_range_count,
)
from quayline.llm.steps import Materializer, salted_join, broadcast_or_salted_join

_LOOKUP_SCHEMA = "node BIGINT, size INT, anchor BIGINT, signature BIGINT, shortened BOOLEAN, cost BIGINT"


def find_candidate_sets(
    sets: DataFrame, similarity: JaccardThreshold, materialize: Materializer
) -> DataFrame:
    """Filter the materialized ``sets`` ``(node, size, copies, text)`` to those that may have a match.

    Most sets can allocate all their units to subsets that no other set shares. That zero-cost allocation
    proves they have no match, so their deletion neighbourhoods need not be indexed. The remaining sets get
    an ``oddness`` score, which is lowest for the text that its near-duplicates derive from.
    """
    sets = sets.filter("size > 0")
    shared_postings = find_matching_postings(
        sets.select("node", "size", "text"),
        lambda batch: Segments(batch, similarity).subsets(),
        SUBSET_POSTING,
        _total_size(sets),
    )
    candidates = (
        shared_postings.groupBy("node", "band", "segments", "spare")
        .count()
        .filter("count > spare")
        .groupBy("node")
        .agg(
            F.min(col("segments") - col("count")).alias("private"), lit(1).alias("load")
        )
    )
    joined = broadcast_or_salted_join(
        sets, materialize(candidates), "node", "load", col("node"), row_bytes=lit(32)
    )
    tie_break = "pmod(xxhash64(node), 1000003) / 1000003D / copies"
    return joined.selectExpr(
        "node", "size", "text", f"(private + {tie_break}) / size AS oddness"
    )


def build_candidate_clusters(
    sets: DataFrame, similarity: JaccardThreshold, materialize: Materializer
) -> DataFrame:
    """Cluster the materialized output of ``find_candidate_sets`` into ``(anchor, node, size, probes, listed)`` rows.

    Each posting list is assigned to the cluster of its anchor, the member with the lowest ``oddness``. Every
    similar pair shares a cluster in which the larger set has ``probes`` set and the other has ``listed`` set.
    Pairs are never enumerated, so a posting list produces only one row per member.
    """
    postings = materialize(
        find_matching_postings(
            sets,
            lambda batch: Segments(batch, similarity).neighbourhoods(),
            NEIGHBOURHOOD_POSTING,
            2 * _total_size(sets),
        )
    )
    list_stats = postings.groupBy("signature").agg(
        count("*").alias("length"),
        count_if(~col("shortened")).alias("whole"),
        min_by("node", "oddness").alias("anchor"),
    )
    list_stats = materialize(list_stats.filter("whole > 0 AND length > 1"))
    with_stats = salted_join(
        postings.drop("oddness"), list_stats, "signature", "length", col("node")
    )
    by_node_hash = group_by_range(
        with_stats,
        pmod(F.hash("node"), estimate_range_count(postings, postings.count())),
    )
    lookup_key = struct("signature", "shortened").alias("target")
    probes = materialize(
        by_node_hash.applyInArrow(_allocate_lookups, _LOOKUP_SCHEMA).select(
            "*", lookup_key
        )
    )

    probed_lists = materialize(
        probes.groupBy("target", "anchor").agg(F.max("cost").alias("length"))
    )
    members = postings.select("node", "size", lookup_key)
    members = salted_join(members, probed_lists, "target", "length", col("node"))
    roles = probes.selectExpr("anchor", "node", "size", "true AS probes").unionByName(
        members.selectExpr("anchor", "node", "size", "false AS probes")
    )
    return _merge_overlapping_clusters(
        materialize(_aggregate_memberships(roles.withColumn("listed", ~col("probes")))),
        sets,
        materialize,
    )


def _aggregate_memberships(roles: DataFrame) -> DataFrame:
    by_member = roles.groupBy("anchor", "node", "size")
    return by_member.agg(
        bool_or("probes").alias("probes"), bool_or("listed").alias("listed")
    )


def _merge_overlapping_clusters(
    members: DataFrame, sets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Merge each cluster into the one with the lowest anchor ``oddness`` among those containing its anchor.

    Clusters of related near-duplicates overlap almost entirely and would repeat the same comparisons.
    Merging is limited to one hop so that clusters with little overlap do not chain together.
    """
    anchors = (
        members.groupBy("anchor")
        .count()
        .join(sets.selectExpr("node AS anchor", "oddness"), "anchor")
    )
    scored = salted_join(members, materialize(anchors), "anchor", "count", col("node"))
    root_options = scored.selectExpr(
        "anchor AS root", "oddness", "stack(2, node, 0, anchor, 1) AS (anchor, load)"
    )
    roots = root_options.groupBy("anchor").agg(
        min_by("root", "oddness").alias("root"), F.sum("load").alias("load")
    )
    with_roots = salted_join(
        members, materialize(roots.filter("load > 0")), "anchor", "load", col("node")
    )
    return _aggregate_memberships(with_roots.withColumn("anchor", col("root")))


def _allocate_lookups(listed: pa.Table) -> pa.Table:
    """Return the index lookups for a batch of sets, skipping each set's ``spare`` most expensive units.

    A segment's first unit looks up identical subsets. Its second looks up the subset among other sets'
    deletions, and its own deletions among their subsets. A unit's cost is the cumulative number of postings
    that the segment reads, so a second unit is never allocated before the first.
    """
    listed = listed.take(
        np.lexsort([listed[name].to_numpy() for name in ("segment", "band", "node")])
    )
    node, band, segment, spare, shortened, length, whole = (
        listed[name].to_numpy()
        for name in ("node", "band", "segment", "spare", "shortened", "length", "whole")
    )
    entry = owners(np.diff(run_offsets(node << 6 | band)))
    offsets = run_offsets(entry << 32 | segment)
    exact_cost = np.where(shortened, 0, whole - 1)
    deletion_cost = np.where(shortened, whole, length - whole)

    # Order each segment's second unit before its first, so that it is dropped first when costs tie.
    costs = np.column_stack(
        [row_sums(exact_cost + deletion_cost, offsets), row_sums(exact_cost, offsets)]
    ).ravel()
    starts = np.repeat(offsets[:-1], 2)
    is_allocated = np.empty(len(costs), bool)
    is_allocated[np.lexsort([-costs, entry[starts]])] = (
        concat_ranges(0, np.bincount(entry[starts])) >= spare[starts]
    )
    use_deletion, use_exact = np.repeat(
        is_allocated.reshape(-1, 2), np.diff(offsets), axis=0
    ).T

    def build_lookups(
        is_selected: np.ndarray, in_deletions: np.ndarray, cost: np.ndarray
    ) -> pa.Table:
        base_columns = {
            name: listed[name] for name in ("node", "size", "anchor", "signature")
        }
        return pa.table(
            base_columns | {"shortened": in_deletions, "cost": cost}
        ).filter(is_selected & (cost > 0))

    return pa.concat_tables(
        [
            build_lookups(use_exact, shortened, exact_cost),
            build_lookups(use_deletion, ~shortened, deletion_cost),
        ]
    )


def _total_size(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0
