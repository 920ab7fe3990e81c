"""Select documents that resemble high-quality examples, using importance resampling.

Two generative bag-of-hashed-n-grams models are fitted, one to the target examples and one to the raw
corpus. Their likelihood ratio is a document's importance weight. Taking the top ``k`` log weights after
adding Gumbel noise samples without replacement in proportion to the weights. Based on
Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling".

The features are unigrams and bigrams of words and word shapes. Shapes have low cardinality, so they can
be estimated from a small target set and are robust to hash collisions in a large corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from quayline.llm.arrays import flat_bytes, mix, row_sums, scale
from quayline.llm.corpus import sanitize_text
from quayline.llm.id_ranges import IdRanges
from quayline.llm.steps import scratch_tables
from quayline.llm.tasks import slices, limit_arrow_batch_size, with_computed_columns
from quayline.llm.words import WordBatch

NUM_BUCKETS = 1 << 16
MAX_EXAMPLES = 20_000

# Log weights of longer texts are normalized to this word count so that length does not dominate.
PASSAGE_WORDS = 128

_PSEUDO_COUNT = 10
# Log ratios are summed as integers so that a weight does not depend on the batch it was computed in.
_FIXED_POINT_SCALE = 2**24

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


@dataclass(frozen=True)
class ImportanceModel:
    """Fixed-point log ratio of target probability to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame) -> "ImportanceModel":
        """Fit the raw n-gram distribution on all rows and the target distribution on ``is_target`` rows."""
        limit_arrow_batch_size(texts.sparkSession)
        inputs = texts.select(
            sanitize_text().alias("text"), expr("is_target IS TRUE AS is_target")
        )
        by_bucket = inputs.mapInArrow(
            _count_features, "bucket BIGINT, raw BIGINT, target BIGINT"
        ).groupBy("bucket")
        counts = by_bucket.agg(
            F.sum("raw").alias("raw"), F.sum("target").alias("target")
        ).toArrow()
        raw, target = (
            np.bincount(counts["bucket"], counts[name], NUM_BUCKETS)
            for name in ("raw", "target")
        )
        # Scale raw counts to the target's size before smoothing, so sparse buckets get a ratio near 1.
        expected = raw * target.sum() / max(raw.sum(), 1)
        log_ratios = np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
        return cls(np.rint(log_ratios * _FIXED_POINT_SCALE).astype(np.int64))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add a ``log_weight`` column. Texts with no words have no features and get 0."""

        def compute_log_weights(texts: pa.Array) -> dict[str, np.ndarray]:
            words = WordBatch(texts)
            sums = (
                row_sums(
                    self.log_ratios[_hash_features(words)].sum(axis=0), words.offsets
                )
                / _FIXED_POINT_SCALE
            )
            return {
                "log_weight": sums
                * PASSAGE_WORDS
                / np.maximum(words.counts, PASSAGE_WORDS)
            }

        return with_computed_columns(
            docs, sanitize_text(), compute_log_weights, "log_weight DOUBLE"
        )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and a ``kept`` flag that marks the top ``k`` sample keys.

    The noise depends only on ``seed``, id and text. Rows with the same id and text are therefore selected
    together, so the sample can exceed ``k`` rows. Null ids are treated like any other id.
    """
    scored = _with_sample_key(docs, model, seed)
    with scratch_tables(docs, "importance") as materialize:
        return _mark_top_k(scored, materialize(scored.select("sample_key")), k)


def resample_from_examples(
    docs: DataFrame, examples: DataFrame, seed: int = 0
) -> DataFrame:
    """Like ``resample``, but use the positive ``examples`` ``(text, is_good)`` as the target.

    The sample size is the number of documents above the weight threshold that best separates positive from
    negative examples, so a clean corpus is kept in full. If either class is missing, all rows are kept.
    The examples also count as raw text. Their weights are collected to the driver, so limit their number
    with ``sample_labelled_examples``.
    """
    with scratch_tables(docs, "importance") as materialize:
        examples = materialize(
            examples.selectExpr("text", "is_good AS is_target").filter(
                "is_target IS NOT NULL"
            )
        )
        model = ImportanceModel.fit(
            docs.selectExpr("text", "false AS is_target").unionByName(examples)
        )
        example_scores = (
            model.weigh(examples).select("log_weight", "is_target").toArrow()
        )
        threshold = _find_best_threshold(
            example_scores["log_weight"].to_numpy(),
            example_scores["is_target"].to_numpy(),
        )

        scored = _with_sample_key(docs, model, seed)
        sample_keys = materialize(scored.select("log_weight", "sample_key"))
        return _mark_top_k(
            scored,
            sample_keys,
            sample_keys.filter(col("log_weight") > threshold).count(),
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` of ``labels`` ``(doc_id, quality)`` by id hash and join their texts."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .selectExpr("doc_id", "quality > 0 AS is_good")
        .orderBy(xxhash64("doc_id"), "is_good")
        .limit(max_examples)
    )
    by_doc_id = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
    )
    return by_doc_id.agg(F.min("text").alias("text"), F.min("is_good").alias("is_good"))


def _with_sample_key(docs: DataFrame, model: ImportanceModel, seed: int) -> DataFrame:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return model.weigh(docs).withColumn(
        "sample_key", col("log_weight") - log(-log(uniform))
    )


def _mark_top_k(scored: DataFrame, sample_keys: DataFrame, k: int) -> DataFrame:
    """Flag the top ``k`` rows, using the exact ``k``-th largest of the materialized ``sample_keys`` as cutoff.

    Recomputing the weights avoids shuffling the texts.
    """
    rank = floor(-col("sample_key") * 2**40)
    ranks = sample_keys.select(rank.alias("rank"))
    ranges = IdRanges.of(ranks, "rank")
    cutoff_row = (
        ranges.with_row_number(ranks, "place", ties=[])
        .filter(f"place = {min(k, ranges.total) - 1}")
        .first()
    )
    return scored.withColumn(
        "kept", rank <= cutoff_row["rank"] if cutoff_row else lit(False)
    )


def _find_best_threshold(weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the lowest midpoint between adjacent weights that minimizes misclassified examples.

    Returns ``-inf`` if either class is missing or no split does better than keeping every example.
    """
    unique_weights, inverse = np.unique(weights, return_inverse=True)
    if is_good.all() or not is_good.any():
        return -math.inf
    error_deltas = np.cumsum(np.bincount(inverse, np.where(is_good, 1, -1)))[:-1]
    split_index = int(np.argmin(np.append(0, error_deltas)))
    return (
        float(unique_weights[split_index - 1 : split_index + 1].mean())
        if split_index
        else -math.inf
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts = np.zeros(NUM_BUCKETS, np.int64)
    target_counts = np.zeros(NUM_BUCKETS, np.int64)
    for batch in batches:
        for chunk in slices(batch["text"]):
            words = WordBatch(batch["text"][chunk])
            buckets = _hash_features(words)
            is_target = batch["is_target"][chunk].to_numpy(zero_copy_only=False)[
                words.doc
            ]
            raw_counts += np.bincount(buckets.ravel(), minlength=NUM_BUCKETS)
            target_counts += np.bincount(
                buckets[:, is_target].ravel(), minlength=NUM_BUCKETS
            )
    nonzero = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _hash_features(words: WordBatch) -> np.ndarray:
    """Return four hash buckets per word: word unigram, word bigram, shape unigram and shape bigram."""
    doc_starts = words.offsets[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    hashes = words.hashes()
    shapes = mix(
        _compute_word_shapes(words.vocabulary)[words.ids] << 1 | (hashes == lag(hashes))
    )
    ngrams = [
        hashes,
        mix(hashes + 3 * lag(hashes)),
        shapes,
        mix(shapes + 3 * lag(shapes)),
    ]
    return np.array([scale(ngram, NUM_BUCKETS) for ngram in ngrams])


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's first and last two bytes by class: uppercase, other letter, digit or literal symbol."""
    data, offsets = flat_bytes(vocabulary)
    data, first, last = np.append(data, np.uint8(0)), offsets[:-1], offsets[1:] - 1
    head, penultimate, tail = (
        _BYTE_CLASSES[data[indices]]
        for indices in (first, np.maximum(first, last - 1), last)
    )
    return head << 16 | penultimate << 8 | tail
