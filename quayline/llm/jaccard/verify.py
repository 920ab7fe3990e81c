"""Verify candidates by exact word comparison, so hash collisions cannot affect the result.

To find connected components, each member of a candidate cluster is first compared with the cluster's anchor,
which resolves a group of near-duplicates in linear time. Only members left unconnected are then compared
with the rest of their cluster, in tiles of bounded size. Listing every edge requires tiling whole clusters,
and counting edges requires tiling whole components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from quayline.llm.arrays import lengths_to_offsets, run_offsets
from quayline.llm.jaccard.partition import JaccardThreshold
from quayline.llm.steps import Materializer, salted_join
from quayline.llm.tasks import with_computed_columns
from quayline.operators.components import connected_components
from quayline.operators.hot_keys import get_shuffle_partitions

# Fixed cost added to each set's shingle count when sizing tiles, so tiles of tiny sets also stay small.
_SET_OVERHEAD = 150
_SIZE_CLASS_RATIO = 1.25


def spanning_links(
    clusters: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    tile_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Return verified edges ``(a, b)`` giving the same components as all edges in the materialized ``clusters``."""
    members = clusters.filter("node <> anchor")
    anchors = members.groupBy("anchor").agg(count("*").alias("load"))
    anchor_sets = sets.selectExpr(
        "node AS anchor", "size AS anchor_size", "text AS anchor_text"
    )
    anchors = materialize(anchors.join(anchor_sets, "anchor"))
    member_texts = members.join(sets.select("node", "text"), "node")
    anchor_edges = materialize(
        _find_anchor_edges(
            salted_join(member_texts, anchors, "anchor", "load", col("node")), threshold
        )
    )

    components = materialize(connected_components(anchor_edges))
    anchors = anchors.join(components.toDF("anchor", "component"), "anchor", "left")
    anchors = materialize(
        anchors.selectExpr(
            "anchor", "load", "coalesce(component, anchor) AS anchor_label"
        )
    )
    members = members.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    members = salted_join(members, anchors, "anchor", "load", col("node"))

    # Compare probes outside the anchor's component with all indexed sets, and the rest only with those outside it.
    sides = members.withColumn(
        "joined", col("label") == col("anchor_label")
    ).selectExpr(
        "*",
        """stack(3, probes,                true,  joined,
                    listed,                false, false,
                    listed AND NOT joined, false, true) AS (needed, probing, for_joined)""",
    )
    tiles = _assign_tiles(
        sides.withColumn("job", struct("anchor", "for_joined")),
        threshold,
        tile_shingles,
        materialize,
    )
    member_edges = _compare_tiles(
        tiles, sets, lambda rows: _Tile(rows, threshold).spanning_links()
    )
    return anchor_edges.unionByName(materialize(member_edges.select("a", "b")))


def all_links(
    clusters: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    tile_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Return every edge ``(a, b, common, united)`` in the materialized ``clusters``, possibly with duplicates."""
    role_expr = "stack(2, probes, true, listed, false) AS (needed, probing)"
    sides = clusters.selectExpr("*", "anchor AS job", "node AS label", role_expr)
    tiles = _assign_tiles(sides, threshold, tile_shingles, materialize)
    return _compare_tiles(tiles, sets, lambda rows: _Tile(rows, threshold).all_links())


def partner_counts(
    members: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
    tile_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """For each node in ``members`` ``(component, node, size)``, sum its neighbors' ``copies`` as ``partners``.

    Unlike clusters, components are disjoint, so each edge is counted in one tile. Tiles return sums, not pairs.
    """

    def count_neighbors(rows: pa.Table) -> pa.Table:
        return _Tile(rows, threshold).partner_counts()

    role_exprs = ("true AS needed", "explode(array(true, false)) AS probing")
    sides = members.selectExpr("*", "component AS job", "node AS label", *role_exprs)
    tiles = _assign_tiles(sides, threshold, tile_shingles, materialize)
    counts = _group_by_tile(tiles, sets.select("node", "text", "copies")).applyInArrow(
        count_neighbors, "node BIGINT, partners BIGINT"
    )
    return counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _find_anchor_edges(pairs: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    def compute_union_sizes(text_pairs: pa.Array) -> dict[str, np.ndarray]:
        words = threshold.words(text_pairs.flatten())
        pair_ids = np.arange(2 * len(text_pairs)) // 2
        return {
            "united": words.distinct_windows(threshold.shingle_words, pair_ids)[
                : len(text_pairs)
            ]
        }

    size = col("size").cast("bigint")
    anchor_size = col("anchor_size")
    candidates = pairs.filter(
        threshold.links(least(size, anchor_size), size, anchor_size)
    )
    with_union_sizes = with_computed_columns(
        candidates, array("text", "anchor_text"), compute_union_sizes, "united BIGINT"
    )
    matches = with_union_sizes.filter(
        threshold.links(size + anchor_size - col("united"), size, anchor_size)
    )
    return matches.selectExpr("node AS a", "anchor AS b")


def _assign_tiles(
    sides: DataFrame,
    threshold: JaccardThreshold,
    tile_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Partition each ``job`` into tile grids that pair each probe once with each indexed set of compatible size.

    There is one grid per size class. Grids whose sets all share the same ``label`` are skipped.
    """
    size = col("size")
    min_size = when(
        col("probing"), greatest(size / 100 * threshold.percent - 0.5, lit(1))
    ).otherwise(size)
    size_classes = sequence(
        *[floor(log(_SIZE_CLASS_RATIO, bound)) for bound in (min_size, size)]
    )
    sides = sides.filter("needed").withColumn("size_class", explode(size_classes))
    sides = materialize(
        sides.select(
            struct("job", "size_class").alias("job"), "node", "size", "label", "probing"
        )
    )
    jobs = sides.groupBy("job").agg(
        count("*").alias("load"),
        expr(
            f"ceil(sum(IF(probing, size + {_SET_OVERHEAD}, 0)) / {tile_shingles})"
        ).alias("width"),
        expr(
            f"ceil(sum(IF(probing, 0, size + {_SET_OVERHEAD})) / {tile_shingles})"
        ).alias("height"),
        expr("min(label) < max(label)").alias("open"),
    )
    jobs = materialize(jobs.filter("open AND width > 0 AND height > 0"))
    replicated = salted_join(sides, jobs, "job", "load", col("node")).selectExpr(
        "*", "explode(sequence(0, IF(probing, height, width) - 1)) AS other"
    )
    return replicated.selectExpr(
        *sides.columns,
        "IF(probing, pmod(xxhash64(node), width), other) AS across",
        "IF(probing, other, pmod(xxhash64(node), height)) AS down",
    )


def _compare_tiles(
    tiles: DataFrame, sets: DataFrame, find_edges: Callable[[pa.Table], list[tuple]]
) -> DataFrame:
    def build_edge_table(rows: pa.Table) -> pa.Table:
        columns = np.array(find_edges(rows), np.int64).reshape(-1, 4).T.copy()
        return pa.table(list(columns), names=["a", "b", "common", "united"])

    grouped = _group_by_tile(tiles, sets.select("node", "text"))
    return grouped.applyInArrow(
        build_edge_table, "a BIGINT, b BIGINT, common BIGINT, united BIGINT"
    )


def _group_by_tile(tiles: DataFrame, sets: DataFrame) -> GroupedData:
    tile_keys = ["job", "across", "down"]
    return (
        tiles.join(sets, "node")
        .repartition(get_shuffle_partitions(tiles), *tile_keys)
        .groupBy(*tile_keys)
    )


class _Tile:
    """A block of indexed sets sorted by size, followed by probe sets. Equal shingles share an id within the tile."""

    def __init__(self, rows: pa.Table, threshold: JaccardThreshold):
        rows = rows.sort_by([("probing", "ascending"), ("size", "ascending")])
        self._rows, self._similarity = rows, threshold
        self._nodes, self._sizes, self._labels = (
            rows[name].to_numpy().astype(np.int64) for name in ("node", "size", "label")
        )
        self._probes = range(len(rows) - np.count_nonzero(rows["probing"]), len(rows))
        words = threshold.words(rows["text"].combine_chunks())
        starts, shingle_ids = words.windows(
            threshold.shingle_words, np.zeros(len(rows), np.int64)
        )
        packed_keys = np.sort(words.doc[starts] << 32 | shingle_ids)
        self._shingles, self._offsets = packed_keys[run_offsets(packed_keys)[:-1]] & (
            2**32 - 1
        ), lengths_to_offsets(self._sizes)
        self._is_own = np.zeros(len(shingle_ids), np.int32)
        # Size filter: a probe skips indexed sets that are larger than it or too small to reach the threshold.
        indexed_sizes = self._sizes[: self._probes.start]
        self._firsts = np.searchsorted(
            indexed_sizes, threshold.least_partner(self._sizes)
        )
        self._ends = np.searchsorted(indexed_sizes, self._sizes, side="right")

    def all_links(self) -> list[tuple]:
        return [
            self._link(probe, *match)
            for probe in self._probes
            for match in self._partners(probe)
        ]

    def spanning_links(self) -> list[tuple]:
        """Return one edge from each probe to every matching component it is not yet connected to."""
        edges, labels = [], self._labels
        for probe in self._probes:
            for neighbor, overlap in self._partners(probe):
                if labels[neighbor] != labels[probe]:
                    edges.append(self._link(probe, neighbor, overlap))
                    labels[labels == labels[neighbor]] = labels[probe]
        return edges

    def partner_counts(self) -> pa.Table:
        """Sum neighbor copies for both endpoints. Equal-size sets probe each other, so only the higher id counts."""
        copies = self._rows["copies"].to_numpy()
        counts = np.zeros(len(self._nodes), np.int64)
        for probe in self._probes:
            neighbors = np.array(
                [neighbor for neighbor, _ in self._partners(probe)], np.int64
            )
            neighbors = neighbors[
                (self._sizes[neighbors] < self._sizes[probe])
                | (self._nodes[neighbors] < self._nodes[probe])
            ]
            counts[probe] += copies[neighbors].sum()
            counts[neighbors] += copies[probe]
        return pa.table({"node": self._nodes, "partners": counts}).filter(counts > 0)

    def _partners(self, probe: int) -> list[tuple[int, int]]:
        """Return ``(index, intersection size)`` for each matching set whose label differs from the probe's."""
        start = self._firsts[probe]
        end = self._ends[probe]
        offsets = self._offsets
        has_other_label = self._labels[start:end] != self._labels[probe]
        if not has_other_label.any():
            return []
        probe_shingles = self._shingles[offsets[probe] : offsets[probe + 1]]
        self._is_own[probe_shingles] = 1
        hits = self._is_own.take(self._shingles[offsets[start] : offsets[end]])
        self._is_own[probe_shingles] = 0
        overlaps = np.add.reduceat(
            hits, offsets[start:end] - offsets[start], dtype=np.int32
        ).astype(np.int64)
        matches = np.flatnonzero(
            has_other_label
            & self._similarity.links(
                overlaps, self._sizes[probe], self._sizes[start:end]
            )
        )
        return list(zip((start + matches).tolist(), overlaps[matches].tolist()))

    def _link(self, probe: int, neighbor: int, overlap: int) -> tuple:
        return (
            self._nodes[probe],
            self._nodes[neighbor],
            overlap,
            self._sizes[probe] + self._sizes[neighbor] - overlap,
        )
