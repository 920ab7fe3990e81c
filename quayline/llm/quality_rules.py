"""Heuristic quality rules, with results stored as a failure bitmask in a metrics table.

The texts are scanned once. The metrics table holds each document's metrics and one bit per failed rule,
so evaluating another policy or running a rule ablation only needs bitwise operations on a narrow table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from quayline.llm.arrays import owners, row_sums
from quayline.llm.corpus import sanitize_text
from quayline.llm.steps import write_table
from quayline.llm.tasks import with_computed_columns
from quayline.llm.words import WordBatch

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
    "top_word_count",
    "n_echo_words",
)

# Failure condition for each rule. A rule's position is its bit index in stored tables, so append new rules.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "few_letter_words": "100 * n_letter_words < 60 * n_words",
    "mostly_capitals": "100 * n_capital_words > 50 * n_words",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "short": "n_words < 50",
    "stuttering": "100 * n_echo_words > 20 * n_words",
}
_RULE_BITS = {name: 1 << bit_index for bit_index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Published versions are immutable."""

    version: str
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[rule] for rule in set(self.rules))

    def violations(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy("base-1", ("few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "few_letter_words",
        "mostly_capitals",
        "one_word_dominates",
        "odd_word_length",
        "stuttering",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-2", (*STANDARD_POLICY.rules, "repeated_lines", "some_symbols", "short")
)


def build_metrics_table(docs: DataFrame, path: str) -> DataFrame:
    """Write each row's ``doc_id``, ``METRIC_COLUMNS`` and ``failure_bits`` to a new table.

    Rows are evaluated independently, regardless of id. All metrics are 0 for a text with no words.
    """
    schema = ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    metrics = with_computed_columns(
        docs.select("doc_id", "text"), sanitize_text(), _compute_metrics, schema
    )
    bitmask_sql = " | ".join(
        f"IF({condition}, {_RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return write_table(
        metrics.drop("text").withColumn("failure_bits", expr(bitmask_sql)), path
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and the comma-separated ``failed_rules``."""
    failed_rules = [
        when(_has_rule_bit(policy.violations(), rule), rule) for rule in RULES
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per rule with the impact of removing it from, or adding it to, the policy.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that also pass the
    rest of the policy, so their outcome depends on this rule alone, and ``words_decided`` is their word
    count. ``implied_bits`` is the bitmask of rules failed by every document that fails this one, or null
    if no document fails it.
    """
    mask_counts = metrics.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def build_rule_stats(rule: str) -> Column:
        fails_rule = _has_rule_bit(col("failure_bits"), rule)
        is_only_failure = fails_rule & (
            policy.violations().bitwiseAND(~_RULE_BITS[rule]) == 0
        )
        return struct(
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            _sum_if(fails_rule, "docs").alias("n_failed"),
            _sum_if(is_only_failure, "docs").alias("n_decided"),
            _sum_if(is_only_failure, "words").alias("words_decided"),
            bit_and(when(fails_rule, col("failure_bits"))).alias("implied_bits"),
        )

    return mask_counts.agg(array(*map(build_rule_stats, RULES)).alias("rules")).select(
        inline("rules")
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count documents and words by ``kept_before`` (old policy) and ``kept_after`` (new policy)."""
    by_outcome = metrics.groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    )
    return by_outcome.agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def _has_rule_bit(bitmask: Column, rule: str) -> Column:
    return bitmask.bitwiseAND(_RULE_BITS[rule]) != 0


def _sum_if(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    starts, first_occurrences = words.windows(1)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_count,
        words.doc[starts],
        np.bincount(first_occurrences)[first_occurrences],
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "top_word_count": top_word_count,
        "n_echo_words": row_sums(
            np.diff(first_occurrences, prepend=-1) == 0, words.offsets
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    doc_indices = owners(pc.list_value_length(line_lists).to_numpy())[has_word]
    distinct_keys = np.unique(
        doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, first_occurrences = words.windows(REPEAT_WINDOW)
    repeated_starts = starts[np.bincount(first_occurrences)[first_occurrences] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return row_sums(is_covered, words.offsets)
