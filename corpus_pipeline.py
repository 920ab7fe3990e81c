"""Pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the raw table directory.
All stages except the last return exactly the ``documents`` columns. Empty input produces empty output;
each stage documents how it handles nulls and duplicate rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quayline.llm import importance, line_dedup, mixing, pieces
from quayline.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    read_table,
    tokenizer_path,
    sanitize_text,
)
from quayline.llm.jaccard.groups import drop_near_duplicates
from quayline.llm.queries import (
    MIXTURE,
    PIECE_MODEL_FILE,
    load_quality_examples,
    with_domain,
)
from quayline.llm.steps import scratch_tables, stored

# Balance sources by downsampling only, since upsampling would reintroduce duplicates.
SINGLE_EPOCH_MIXTURE = replace(MIXTURE, max_epochs=1, share=0.8)


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting the high-quality examples in ``sf_dir``.

    Duplicate rows are kept or dropped together. A text with no words gets the neutral weight 1.
    """
    resampled = importance.resample_from_examples(
        docs.select(*DOCUMENT_COLUMNS), load_quality_examples(spark, sf_dir)
    )
    return resampled.filter("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and drop documents this leaves with no words.

    A passage is three lines, or fewer if they exceed 50 words. ``n_chars`` is recomputed for modified texts.
    All other rows pass through unchanged, including those with null text.
    """
    is_unchanged = col("n_removed_lines") == 0
    return (
        line_dedup.remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Texts with no words are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, matching the target weights as closely as one epoch allows.

    A null or unknown language or source forms its own mixture branch with the default weight.
    """
    mixed = mixing.mix(
        with_domain(docs.select(*DOCUMENT_COLUMNS)), SINGLE_EPOCH_MIXTURE
    )
    return mixed.select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into ``ids``, including EOS, and flag whether it round-trips. Null counts as empty."""
    encoded = pieces.encode(
        docs.select(*DOCUMENT_COLUMNS),
        tokenizer_path(PIECE_MODEL_FILE),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == sanitize_text()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_repeated_passages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as the next stage's input."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with scratch_tables(docs, "pipeline") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), last_name)
