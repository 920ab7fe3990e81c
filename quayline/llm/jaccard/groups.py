"""Group near-duplicate documents into connected components of the text similarity graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from quayline.llm.corpus import WORD_PATTERN, sanitize_text
from quayline.llm.jaccard import candidates
from quayline.llm.jaccard.partition import JaccardThreshold
from quayline.llm.jaccard.verify import all_links, partner_counts, spanning_links
from quayline.llm.steps import Materializer, salted_join, scratch_tables, stored
from quayline.llm.tasks import with_computed_columns
from quayline.operators.components import connected_components

TILE_SHINGLES = 150_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words
    has no shingles and matches nothing. ``component_id`` is the minimum id in the connected component. Rows
    are grouped by text only, so ids need not be unique, and a null id is used only if there is no other.
    ``tile_shingles`` controls the size of each unit of work and does not affect the result.
    """
    joined = _join_text_groups(
        docs, _group_distinct_texts(docs, similarity, tile_shingles)
    )
    return joined.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "IF(size = 0, 1L, rows) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row with the minimum id from each ``near_duplicate_groups`` group."""
    text_groups = _group_distinct_texts(docs, similarity, tile_shingles)
    canonical_keys = text_groups.filter("digest = first.digest").selectExpr(
        "first AS identity", "true AS is_first"
    )
    has_words = sanitize_text().rlike(WORD_PATTERN).alias("has_words")
    keyed_docs = docs.select(
        struct("*").alias("row"), _row_key(_text_digest()), has_words
    )
    return (
        keyed_docs.join(canonical_keys, "identity", "left")
        .withColumn(
            "repeat",
            row_number().over(Window.partitionBy("identity").orderBy("has_words")),
        )
        .filter("NOT has_words OR is_first AND repeat = 1")
        .select("row.*")
    )


def link_counts(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``component_id``, ``text_id`` and ``n_links`` for each input row.

    ``n_links`` is the number of other rows that match the row, including exact duplicates. ``text_id`` is the
    id that represents its text in ``similar_pairs``. A row with no words has no matches and keeps its own id.
    Unlike finding the groups, counting matches is quadratic in the number of distinct texts per group.
    """
    with scratch_tables(docs, "jaccard") as materialize:
        sets = materialize(_deduplicate_texts(docs, similarity))
        text_groups = materialize(
            _assign_components(sets, similarity, tile_shingles, materialize)
        ).withColumnRenamed("doc_id", "text_id")
        match_counts = partner_counts(
            text_groups.filter("texts > 1"),
            sets,
            similarity,
            tile_shingles,
            materialize,
        )
        with_counts = stored(
            text_groups.join(match_counts, "node", "left"), "link-counts"
        )
    return _join_text_groups(docs, with_counts).selectExpr(
        "doc_id",
        "component_id",
        "IF(size = 0, doc_id, text_id) AS text_id",
        "IF(size = 0, 0L, copies - 1 + coalesce(partners, 0)) AS n_links",
    )


def similar_pairs(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return every pair of distinct, similar texts as ``doc_id``, ``other_id`` and ``jaccard`` similarity.

    Exact duplicates are represented by their minimum id, or null if they have none. Nearly every pair in a
    group of near-duplicates matches, so prefer ``near_duplicate_groups`` or ``link_counts`` when they suffice.
    """
    with scratch_tables(docs, "jaccard") as materialize:
        sets = materialize(_deduplicate_texts(docs, similarity))
        candidate_sets = materialize(
            candidates.find_candidate_sets(sets, similarity, materialize)
        )
        clusters = materialize(
            candidates.build_candidate_clusters(candidate_sets, similarity, materialize)
        )
        edges = all_links(
            clusters, candidate_sets, similarity, tile_shingles, materialize
        )
        pairs = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "common / united AS jaccard"
        ).distinct()
        for side in "ab":
            pairs = pairs.join(
                sets.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"), side
            )
        ids = array_sort(array("a_id", "b_id"))
        return stored(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard"),
            "similar-pairs",
        )


def _deduplicate_texts(docs: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return each distinct text with its ``node`` id, minimum ``doc_id``, ``copies``, ``size`` and ``digest``."""
    texts = docs.groupBy(sanitize_text().alias("text")).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    sets = with_computed_columns(
        texts,
        col("text"),
        lambda batch: {"size": similarity.sizes(batch)},
        "size BIGINT",
    )
    return sets.select("*", _text_digest(), monotonically_increasing_id().alias("node"))


def _group_distinct_texts(
    docs: DataFrame, similarity: JaccardThreshold, tile_shingles: int
) -> DataFrame:
    """Return each distinct text's ``digest``, ``copies`` and ``size``, plus its group's ``first`` and ``rows``."""
    with scratch_tables(docs, "jaccard") as materialize:
        sets = materialize(_deduplicate_texts(docs, similarity))
        text_groups = _assign_components(sets, similarity, tile_shingles, materialize)
        return stored(
            text_groups.select("digest", "copies", "size", "first", "rows"),
            "text-classes",
        )


def _assign_components(
    sets: DataFrame,
    similarity: JaccardThreshold,
    tile_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign a connected ``component`` to each of the materialized ``sets`` and drop the text column.

    Also adds the component's minimum row key (``first``), row count (``rows``) and text count (``texts``).
    """
    candidate_sets = materialize(
        candidates.find_candidate_sets(sets, similarity, materialize)
    )
    clusters = materialize(
        candidates.build_candidate_clusters(candidate_sets, similarity, materialize)
    )
    components = connected_components(
        spanning_links(clusters, candidate_sets, similarity, tile_shingles, materialize)
    )

    members = sets.drop("text").join(components, "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    component_stats = members.groupBy("component").agg(
        F.min(_row_key(col("digest"))).alias("first"),
        F.sum("copies").alias("rows"),
        count("*").alias("texts"),
    )
    return salted_join(
        members, materialize(component_stats), "component", "texts", col("node")
    )


def _join_text_groups(docs: DataFrame, text_groups: DataFrame) -> DataFrame:
    """Join each row's ``doc_id`` to the materialized ``text_groups`` on text digest and add ``component_id``."""
    joined = salted_join(
        docs.select("doc_id", _text_digest()),
        text_groups,
        "digest",
        "copies",
        col("doc_id"),
    )
    return joined.withColumn("component_id", expr("IF(size = 0, doc_id, first.doc_id)"))


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _row_key(digest: Column) -> Column:
    """Build a composite key from the id and text digest. Null ids sort last."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", digest).alias("identity")
