import math

import pytest
from pyspark.sql.functions import avg, col

from quayline.llm import importance, queries
from quayline.llm.corpus import read_table
from quayline.llm.importance import ImportanceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, data_folder, make_df

EXAMPLE_SCHEMA = "text STRING, is_good BOOLEAN"


def shouting(seed: int) -> str:
    """Generate low-quality text: uppercase words separated by exclamation marks."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where the word "a" makes up all of the target corpus and half of the raw corpus."""
    return ImportanceModel.fit(
        make_df(
            spark, [("a", True), ("b", False)] * 2000, "text STRING, is_target BOOLEAN"
        )
    )


def test_weight_is_log_likelihood_ratio_of_target_to_raw(spark, model):
    weights = dict(
        model.weigh(documents(spark, [(1, "a"), (2, "b"), (3, None)]))
        .drop("text")
        .collect()
    )
    assert weights[1] == pytest.approx(2 * math.log(2), abs=0.02)
    assert weights[2] < -5 and weights[3] == 0


def test_samples_exactly_k_rows_in_proportion_to_weight(spark, model):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', '') AS text"
    )
    sample_counts = dict(
        importance.resample(docs, model, k=1000)
        .filter("kept")
        .groupBy("text")
        .count()
        .collect()
    )
    assert sum(sample_counts.values()) == 1000
    assert sample_counts["a"] == pytest.approx(800, abs=45)


def test_sample_depends_on_seed_but_not_partitioning(spark, model):
    docs = documents(spark, [(doc_id, "a") for doc_id in range(60)])
    baseline, coalesced, reseeded = (
        to_multiset(importance.resample(df, model, 20, seed))
        for df, seed in ((docs, 1), (docs.coalesce(1), 1), (docs, 2))
    )
    assert baseline == coalesced != reseeded
    assert [
        importance.resample(docs, model, k).filter("kept").count() for k in (0, 99)
    ] == [0, 60]


def test_resampling_agrees_with_held_out_labels(spark):
    docs, labels = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    examples = importance.sample_labelled_examples(
        docs, labels.filter("doc_id % 2 = 0")
    )
    held_out = importance.resample_from_examples(docs, examples).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1


def test_query_keeps_rows_with_largest_sample_keys(spark):
    rows = (
        queries.importance_sample(spark, data_folder("sf0.001"))
        .orderBy("sample_key")
        .collect()
    )
    kept_flags = [row.kept for row in rows]
    assert kept_flags == sorted(kept_flags) and 0.7 < sum(kept_flags) / len(rows) < 1


def test_keeps_clean_corpus_and_rejects_low_quality_corpus(spark):
    examples = [(generate_text(seed, 80), True) for seed in range(30)] + [
        (shouting(seed), False) for seed in range(9)
    ]
    for make_text, expected in (
        (lambda seed: generate_text(seed, 80), True),
        (shouting, False),
    ):
        docs = documents(spark, [(seed, make_text(seed)) for seed in range(100, 140)])
        sample = importance.resample_from_examples(
            docs, make_df(spark, examples, EXAMPLE_SCHEMA)
        )
        assert {row.kept for row in sample.collect()} == {expected}


def test_keeps_all_edge_case_rows_without_labelled_examples(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (1, "twice"), (1, "twice")]
    docs = with_extra_columns(
        documents(spark, rows), "kept", "log_weight", "is_target", "rank"
    )
    sample = importance.resample_from_examples(
        docs, make_df(spark, [(None, None)], EXAMPLE_SCHEMA)
    )
    assert to_multiset(sample.filter("kept").select("doc_id", "text")) == to_multiset(
        rows
    )
    assert (
        importance.resample_from_examples(
            documents(spark, []), make_df(spark, [], EXAMPLE_SCHEMA)
        ).collect()
        == []
    )
