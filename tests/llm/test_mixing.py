import struct
from collections import defaultdict
from dataclasses import replace
from itertools import count

import pytest
import xxhash
from pyspark.sql.functions import col

from quayline.llm import mixing, queries
from quayline.llm.mixing import MixtureLevel, MixtureConfig
from tests.llm.support import read_sample_rows, with_extra_columns
from tests.support import to_multiset, data_folder, make_df

SCHEMA = "doc_id BIGINT, domain STRING, source STRING, tokens BIGINT, text STRING"
UNIFORM_RECIPE = MixtureConfig([MixtureLevel("domain"), MixtureLevel("source")])


def compute_budgets(
    spark, available_tokens: dict[str, int], config: MixtureConfig
) -> dict[str, int]:
    """Return the token budget per leaf. Leaves are keyed by two letters: domain, then source."""
    docs = make_df(
        spark,
        [(1, *leaf, num_tokens) for leaf, num_tokens in available_tokens.items()],
        SCHEMA,
    )
    return {
        "".join(row.path): row.budget
        for row in mixing.plan_budgets(docs, config, col("tokens")).collect()
    }


def epoch_order(*values: int) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(struct.pack("<q", value), seed=state)
    return state - (state >> 63 << 64)


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ((900, 900, 900, 900), (100, 100, 100, 100)),
        ((10, 900, 900, 900), (10, 190, 100, 100)),
        ((10, 50, 900, 900), (10, 50, 170, 170)),
        ((10, 50, 120, 900), (10, 50, 120, 220)),
        ((10, 50, 0, 30), (10, 50, 0, 30)),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_other_branches(
    spark, supplies, expected
):
    leaves = ["ax", "ay", "bx", "by"]
    assert compute_budgets(
        spark, dict(zip(leaves, supplies)), replace(UNIFORM_RECIPE, tokens=400)
    ) == dict(zip(leaves, expected))


def test_budgets_respect_weights_overrides_and_max_epochs(spark):
    config = MixtureConfig(
        [MixtureLevel("domain", {"a": 3, "c": 0}), MixtureLevel("source")],
        {("b", "y"): 4},
        max_epochs=2.5,
        tokens=400,
    )
    budgets = compute_budgets(
        spark, {"ax": 20, "ay": 900, "bx": 900, "by": 900, "cx": 900}, config
    )
    assert budgets == {"ax": 50, "ay": 250, "bx": 20, "by": 80, "cx": 0}


def test_query_samples_each_leaf_by_epoch_until_budget_is_met(spark):
    folder = data_folder("sf0.01")
    token_counts_by_leaf = defaultdict(dict)
    expected = []
    for row in read_sample_rows("documents", "sf0.01"):
        token_counts_by_leaf[row["lang"], row["source"]][row["doc_id"]] = len(
            row["text"].encode().split()
        )
    plan = queries.mixture_budgets(spark, folder).collect()
    for leaf in plan:
        token_counts, remaining_budget = (
            token_counts_by_leaf[leaf.lang, leaf.source],
            leaf.budget,
        )
        doc_epochs = (
            (doc_id, e)
            for e in count()
            for doc_id in sorted(
                token_counts, key=lambda doc_id: epoch_order(0, e, doc_id)
            )
        )
        while remaining_budget > 0:
            expected.append(next(doc_epochs))
            remaining_budget -= token_counts[expected[-1][0]]
    assert to_multiset(
        queries.source_mixture(spark, folder).select("doc_id", "epoch")
    ) == to_multiset(expected)
    assert sum(leaf.budget for leaf in plan) == pytest.approx(
        sum(leaf.supply for leaf in plan), abs=len(plan)
    )
    assert max(leaf.epochs for leaf in plan) == 2


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None, None, 0, "a b"),
        (1, None, None, 0, "a b"),
        (None, "a", None, 0, "c"),
        (2, "a", None, 0, None),
    ]
    empty_text_row = (3, "b", "x", 0, "")
    docs = with_extra_columns(
        make_df(spark, [*rows, empty_text_row], SCHEMA),
        "path",
        "epoch",
        "row",
        "n_tokens",
    )
    mixed = mixing.mix(docs, replace(UNIFORM_RECIPE, max_epochs=2, share=5))
    assert to_multiset(mixed.select("doc_id", "text", "epoch")) == to_multiset(
        (r[0], r[4], e) for r in rows for e in (0, 1)
    )
    assert mixing.mix(make_df(spark, [], SCHEMA), UNIFORM_RECIPE).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig([MixtureLevel("source", {"a": -1})])
