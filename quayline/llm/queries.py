"""Queries that run each operator on a folder of raw tables with production settings.

Where an operator's full output is as large as the corpus, the query returns digests of it instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    try_divide,
    when,
)

from quayline.llm import (
    importance,
    line_dedup,
    mixing,
    pieces,
    quality_rules,
    sharding,
    simhash,
    site_templates,
    token_store,
)
from quayline.llm.corpus import read_table, tokenizer_path, sanitize_text
from quayline.llm.id_ranges import IdRanges
from quayline.llm.jaccard.groups import near_duplicate_groups
from quayline.llm.steps import stored
from quayline.sources.folders import new_work_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 40
RECORD_OVERHEAD = 16

# Sources in each mixture domain. Unlisted sources get a null domain.
DOMAINS = {
    "web": [f"src{index}" for index in range(8)],
    "news": [f"src{index}" for index in range(8, 12)],
    "books": [f"src{index}" for index in range(12, 16)],
    "encyclopedias": [f"src{index}" for index in range(16, 20)],
}
MIXTURE = mixing.MixtureConfig(
    levels=(
        mixing.MixtureLevel(
            "domain", {"web": 8, "news": 3, "books": 5, "encyclopedias": 4}
        ),
        mixing.MixtureLevel("lang", {"en": 9, "de": 4, "fr": 4, "es": 3}),
        mixing.MixtureLevel("source"),
    ),
    max_epochs=2,
)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids with an EOS token, decode them, and hash both results."""
    docs = read_table(spark, folder, "documents")
    return pieces.encode(
        docs, tokenizer_path(PIECE_MODEL_FILE), decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, record size and text checksum.

    Shards are balanced by row count. Adding a shard redistributes all rows, so ``grown_shard`` is always null.
    """
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to the high-quality examples, and whether it is sampled."""
    docs = read_table(spark, folder, "documents")
    sample = importance.resample_from_examples(
        docs, load_quality_examples(spark, folder)
    )
    return sample.select("doc_id", "log_weight", "sample_key", "kept")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, failure bitmask and result under the standard policy."""
    return quality_rules.apply_policy(_build_quality_metrics(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy",
    )


def rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Report the impact of removing each rule from, or adding it to, the standard policy."""
    return quality_rules.compute_ablations(_build_quality_metrics(spark, folder))


def indexed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store, then look up every document through its index and checksum the token ids."""
    docs = read_table(spark, folder, "documents")
    path = new_work_folder(spark, "tokens")
    files = token_store.write_tokens(
        docs, path, tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return token_store.lookup_tokens(docs, files).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of three lines or over 50 words, keeping the first, and count the removed lines."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mixture the size of the corpus, with one row for each epoch in which a document is selected."""
    mixture = mixing.mix(with_domain(read_table(spark, folder, "documents")), MIXTURE)
    return mixture.select(
        "doc_id", "domain", "lang", "source", "epoch", "epoch_order", "n_tokens"
    )


def mixture_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available and budgeted tokens per source and language, for review before sampling."""
    plan = mixing.plan_budgets(
        with_domain(read_table(spark, folder, "documents")), MIXTURE
    )
    level_cols = [
        col("path")[depth].alias(level.column)
        for depth, level in enumerate(MIXTURE.levels)
    ]
    return plan.select(
        *level_cols,
        "n_docs",
        "supply",
        "budget",
        try_divide("budget", "supply").alias("epochs"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by at least 80% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document, count its neighbours, and measure how much an edit changes the fingerprint.

    The edit replaces the last third of the text with the start of the next document in descending id
    order, wrapping around at the end. ``near_edited`` and ``near_next`` are the Hamming similarities to
    the edited text and to that next document, which serve as baselines for choosing a search radius.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", sanitize_text().alias("text")
    )
    edited_docs = (
        IdRanges.of(docs, "doc_id")
        .with_predecessor(docs, "text", "next_text", "number")
        .withColumn("n_chars", length("text").cast("bigint"))
        .withColumn(
            "edited",
            expr(
                "left(text, n_chars - n_chars DIV 3) || left(next_text, n_chars DIV 3)"
            ),
        )
    )
    versions = edited_docs.selectExpr(
        "number",
        "doc_id",
        "n_chars",
        "stack(2, text, NULL, edited, sha2(edited, 256)) AS (text, edited_sha256)",
    )
    is_edited = isnotnull("edited_sha256")
    doc_fingerprints = simhash.fingerprints(
        versions, ["number", "doc_id", "n_chars", "edited_sha256"]
    )
    doc_fingerprints = doc_fingerprints.groupBy("number", "doc_id", "n_chars").agg(
        F.max("edited_sha256").alias("edited_sha256"),
        F.max(when(~is_edited, col("fingerprint"))).alias("fingerprint"),
        F.max(when(is_edited, col("fingerprint"))).alias("edited"),
    )
    doc_fingerprints = stored(doc_fingerprints, "fingerprints")
    neighbours = simhash.with_neighbours(doc_fingerprints)
    original_fingerprint = col("fingerprint")
    return (
        IdRanges.of(doc_fingerprints, "number")
        .with_predecessor(neighbours, "fingerprint", "next", "place")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            simhash.to_hex(original_fingerprint).alias("fingerprint"),
            simhash.to_hex(col("edited")).alias("edited_fingerprint"),
            simhash.hamming_similarity(original_fingerprint, col("edited")).alias(
                "near_edited"
            ),
            simhash.hamming_similarity(original_fingerprint, col("next")).alias(
                "near_next"
            ),
            "n_neighbours",
            "first_neighbour_id",
        )
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return site_templates.extract_main_text(read_table(spark, folder, "pages"))


def load_quality_examples(spark: SparkSession, folder: str) -> DataFrame:
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return importance.sample_labelled_examples(docs, labels)


def with_domain(docs: DataFrame) -> DataFrame:
    matches = [
        when(col("source").isin(sources), domain) for domain, sources in DOMAINS.items()
    ]
    return docs.withColumn("domain", coalesce(*matches))


def _build_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.build_metrics_table(
        read_table(spark, folder, "documents"), new_work_folder(spark, "ledger")
    )
