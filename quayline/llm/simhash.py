"""SimHash fingerprints and exact neighbour search within a Hamming radius.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms", and Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling". Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from quayline.llm.corpus import WORD_PATTERN, sanitize_text
from quayline.llm.steps import unique_column_name, salted_join, scratch_tables, stored

FINGERPRINT_BITS = 64

# Each 64-bit sum packs two counters: bit ``i`` in the lower half and bit ``i + 32`` in the upper half.
_PACKED_COUNTER_MASK = 1 << 32 | 1


def length_weight(term: Column) -> Column:
    """Weight a term by its capped length, a proxy for rarity that needs no corpus statistics."""
    return least(length(term), lit(12))


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    weight_fn: Callable[[Column], Column] = length_weight,
) -> DataFrame:
    """Return the ``keys`` and 64-bit ``fingerprint`` of every row, including rows with null or duplicate keys.

    Terms are the distinct words of the lowercased text, and ``weight_fn`` gives each a small positive
    integer weight. A bit is set if the terms whose hash has that bit carry more than half of the total
    weight, so a tie leaves it unset and a text with no words has fingerprint 0.
    """
    words = array_distinct(
        regexp_extract_all(lower(sanitize_text()), lit(WORD_PATTERN), 0)
    )
    key_aliases = [f"key{index}" for index in range(len(keys))]
    # The text hash separates different texts that share a key. Duplicate texts scale all counters equally.
    texts = docs.select(*map(col, keys), xxhash64("text"), words).toDF(
        *key_aliases, "text_hash", "terms"
    )
    terms = texts.select(
        *key_aliases, "text_hash", posexplode_outer("terms").alias("place", "term")
    )
    weighted_terms = terms.withColumns(
        {"hash": xxhash64("term"), "weight": weight_fn(col("term")).cast("bigint")}
    )

    counters = [
        f"sum((shiftright(hash, {bit}) & {_PACKED_COUNTER_MASK}) * weight)"
        for bit in range(32)
    ]
    bit_weights = weighted_terms.groupBy(*key_aliases, "text_hash").agg(
        expr(f"array({', '.join(counters)})").alias("ayes"),
        F.sum(when(isnotnull("term"), col("weight"))).alias("total"),
        count_if(coalesce("place", lit(0)) == 0).cast("int").alias("copies"),
    )
    fingerprint = expr(
        f"""aggregate(sequence(0, {FINGERPRINT_BITS - 1}), 0L, (bits, i) -> bits | IF(
            2 * (shiftright(ayes[i % 32], i - i % 32) & {2**32 - 1}) > total, shiftleft(1L, i), 0L))"""
    )
    doc_fingerprints = bit_weights.select(
        *key_aliases, explode(array_repeat(fingerprint, "copies"))
    )
    return doc_fingerprints.toDF(*keys, "fingerprint")


def distance(a: Column, b: Column) -> Column:
    return bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def find_near_duplicate_pairs(
    df: DataFrame, radius: int = 3, n_blocks: int = 6, tile_rows: int = 512
) -> DataFrame:
    """Return all pairs of rows whose ``fingerprint`` differs in 1 to ``radius`` bits, as structs ``a`` and ``b``.

    The input must have distinct fingerprints and be cheap to scan twice. Fingerprints are split into
    ``n_blocks`` blocks. Near duplicates differ in at most ``radius`` blocks, so one hash table per
    combination of leading blocks finds every pair. Each pair is emitted only by its first matching table.
    Buckets with more than ``tile_rows`` rows are split into tiles to distribute the comparisons across
    tasks. More blocks produce more tables with smaller buckets.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}")
    masks = expr(
        f"array({', '.join(f'{mask}L' for mask in _table_masks(radius, n_blocks))})"
    )
    entries = df.select(
        struct("*").alias("row"), posexplode(masks).alias("table", "mask")
    )
    entries = entries.selectExpr(
        "row", "struct(table, row.fingerprint & mask AS lead) AS bucket"
    )
    bucket_sizes = stored(
        entries.groupBy("bucket").count().filter("count > 1"), "simhash-buckets"
    )
    candidates = salted_join(
        entries, bucket_sizes, "bucket", "count", col("row.fingerprint")
    )
    candidates = stored(
        candidates.withColumn("tiles", ceil(col("count") / tile_rows)),
        "simhash-entries",
    )

    row_tile = "pmod(xxhash64(row.fingerprint), tiles)"
    all_tiles = "explode(sequence(0, tiles - 1))"
    left = candidates.selectExpr(
        "bucket", "row AS a", f"{row_tile} AS across", f"{all_tiles} AS down"
    )
    right = candidates.selectExpr(
        "bucket", "row AS b", f"{all_tiles} AS across", f"{row_tile} AS down"
    )
    a = col("a.fingerprint")
    b = col("b.fingerprint")
    table_matches = transform(masks, lambda mask: a.bitwiseXOR(b).bitwiseAND(mask) == 0)
    return (
        left.join(right, ["bucket", "across", "down"])
        .filter((a < b) & (distance(a, b) <= radius))
        .filter(array_position(table_matches, True) == col("bucket.table") + 1)
        .select("a", "b", distance(a, b).alias("distance"))
    )


def with_neighbours(
    doc_fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add neighbour statistics to a materialized table of ``(doc_id, fingerprint, ...)`` rows.

    ``n_neighbours`` counts the other rows within ``radius`` bits, and ``first_neighbour_id`` is the
    minimum ``doc_id`` among them and the row itself. Fingerprints are deduplicated before the search.
    Rows with a null fingerprint get null in both columns.
    """
    count_col = unique_column_name("copies", doc_fingerprints)
    with scratch_tables(doc_fingerprints, "simhash") as materialize:
        groups = materialize(
            doc_fingerprints.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(count("*").alias("size"), F.min("doc_id").alias("first_id"))
        )
        edges = find_near_duplicate_pairs(groups, radius, n_blocks).selectExpr(
            """inline(array(struct(a.fingerprint, b.size, b.first_id, 0L AS own),
                            struct(b.fingerprint, a.size, a.first_id, 0L AS own)))"""
        )
        neighbour_stats = edges.unionByName(
            groups.withColumn("own", col("size"))
        ).groupBy("fingerprint")
        neighbour_stats = neighbour_stats.agg(
            (F.sum("size") - 1).alias("n_neighbours"),
            F.min("first_id").alias("first_neighbour_id"),
            F.sum("own").alias(count_col),
        )
        neighbour_stats = stored(neighbour_stats, "simhash-neighbours")
    rows = doc_fingerprints.drop("n_neighbours", "first_neighbour_id")
    return salted_join(
        rows, neighbour_stats, "fingerprint", count_col, col("doc_id"), "left"
    ).drop(count_col)


def _table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask of each hash table's leading bits.

    Masking yields the same buckets as permuting those bits to the front.
    """
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in zip(boundaries, boundaries[1:])]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [
        mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]
