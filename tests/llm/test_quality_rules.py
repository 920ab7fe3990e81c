import pytest

from quayline.llm import quality_rules, queries, sql
from quayline.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import to_multiset, data_folder

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 60)} {generate_text(2, 16)}",
    "many_symbols": generate_text(4, 60).replace(" ", "### "),
    "few_letter_words": " ".join(map(str, range(1000, 1060))),
    "mostly_capitals": generate_text(5, 60).upper(),
    "one_word_dominates": generate_text(6, 40).replace(" ", " spam "),
    "odd_word_length": " ".join(
        generate_text(seed, 6).replace(" ", "") for seed in range(60)
    ),
    "repeated_lines": "\n".join(
        f"{generate_text(seed, 20)}\nmore" for seed in range(5)
    ),
    "stuttering": " ".join(
        word for word in generate_text(7, 20).split() for _ in range(3)
    ),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    rows += [
        (-1 - index, text) for index, text in enumerate(LOW_QUALITY_TEXTS.values())
    ]
    return quality_rules.build_metrics_table(
        documents(spark, rows), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_metrics_match_sql(spark, corpus):
    assert_matches_sql(
        queries.rule_verdicts(spark, corpus), sql.BASE_MEASUREMENTS_SQL, corpus
    )


def test_each_rule_rejects_its_low_quality_example(ledger):
    results = quality_rules.apply_policy(
        ledger.filter("doc_id < 0"), STRICT_POLICY
    ).collect()
    for row in results:
        assert not row.kept and list(LOW_QUALITY_TEXTS)[
            -1 - row.doc_id
        ] in row.failed_rules.split(",")


def test_standard_policy_agrees_with_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.rule_verdicts(spark, data_folder("sf0.01")).collect()
    }
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
    labelled = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in read_sample_rows("labels", "sf0.01")
    ]
    good_kept_flags = [
        row.kept for row, quality in labelled if quality and not row.base_failed
    ]
    bad_kept_flags = [row.kept for row, quality in labelled if not quality]
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.05 * len(bad_kept_flags)


def test_ablations_match_toggling_each_rule(ledger):
    rows = ledger.collect()
    for ablation in quality_rules.compute_ablations(ledger).collect():
        rule_mask = QualityPolicy("one", [ablation.rule]).mask
        masks = STANDARD_POLICY.mask, STANDARD_POLICY.mask ^ rule_mask
        changed = [
            row
            for row in rows
            if len({row.failure_bits & mask == 0 for mask in masks}) == 2
        ]
        failure_masks = [
            row.failure_bits for row in rows if row.failure_bits & rule_mask
        ]
        assert (ablation.n_decided, ablation.words_decided) == (
            len(changed),
            sum(row.n_words for row in changed),
        )
        assert ablation.n_failed == len(failure_masks)
        assert ablation.implied_bits == sum(
            1 << bit
            for bit in range(len(RULES))
            if all(f >> bit & 1 for f in failure_masks)
        )


def test_strict_policy_keeps_subset_of_base_policy_documents(ledger):
    changes = {
        (row[0], row[1]): row.n_docs
        for row in quality_rules.compare_policies(
            ledger, BASE_POLICY, STRICT_POLICY
        ).collect()
    }
    assert changes.keys() == {(True, True), (True, False), (False, False)}
    assert sum(changes.values()) == ledger.count()


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark, tmp_path):
    docs = documents(spark, [(None, generate_text(1, 20)), (1, None), (1, None)])
    metrics = quality_rules.build_metrics_table(
        with_extra_columns(docs, "n_words", "kept"), str(tmp_path / "odd")
    )
    result = quality_rules.apply_policy(metrics).select("doc_id", "n_words", "kept")
    assert to_multiset(result) == to_multiset(
        [(None, 20, True), (1, 0, False), (1, 0, False)]
    )

    empty_metrics = quality_rules.build_metrics_table(
        documents(spark, []), str(tmp_path / "empty")
    )
    assert empty_metrics.isEmpty()
    assert [
        row.n_failed for row in quality_rules.compute_ablations(empty_metrics).collect()
    ] == [0] * len(RULES)
