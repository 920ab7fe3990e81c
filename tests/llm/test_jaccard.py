import random
from collections import Counter
from itertools import chain, combinations

import pyarrow as pa
import pytest

from quayline.llm import queries, sql
from quayline.llm.jaccard import candidates
from quayline.llm.jaccard.groups import (
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    similar_pairs,
)
from quayline.llm.jaccard.partition import Segments, JaccardThreshold
from quayline.llm.steps import scratch_tables
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, make_df


def shingles(text: str, width: int) -> set:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(shingle_sets: list[set], threshold_percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def cluster_by_brute_force(
    texts: list[str], similarity: JaccardThreshold
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for i, j in all_links(shingle_sets, similarity.percent):
        low, high = sorted((labels[i], labels[j]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return [
        (i, len(shingle_sets[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate text variants of many lengths, most near the similarity threshold and some with boilerplate."""
    rng, texts = random.Random(seed), []
    for length in [*range(1, 45), 66, 70, 130, 140, 250, 515]:
        variants = [
            (
                generate_text(0, 25) * rng.randint(0, 1)
                + " "
                + generate_text(length, length)
            ).split()
        ]
        for _ in range(60 if length == 70 else 6):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, len(words) // 35)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            length_delta = rng.randint(-len(words) // 4, len(words) // 4)
            variants.append(
                words[:length_delta]
                if length_delta < 0
                else words + generate_text(rng.random(), length_delta).split()
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_query_matches_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicates(spark, corpus), sql.NEAR_DUPLICATES_SQL, corpus
    )


@pytest.mark.parametrize(
    ("similarity", "tile"),
    [(JaccardThreshold(), 700), (JaccardThreshold(45, 2), 150_000)],
)
def test_groups_match_brute_force(spark, similarity, tile):
    texts = generate_near_duplicates(seed=similarity.percent)
    result = near_duplicate_groups(documents(spark, enumerate(texts)), similarity, tile)
    assert to_multiset(result) == to_multiset(cluster_by_brute_force(texts, similarity))


def test_pairs_match_brute_force(spark):
    texts = sorted(
        {*generate_near_duplicates(seed=2), *generate_near_duplicates(seed=3)}
    )
    sets = [shingles(text, 5) for text in texts]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in all_links(sets, 80)
    ]
    assert len(expected) > 300
    assert to_multiset(
        similar_pairs(documents(spark, enumerate(texts * 2)), tile_shingles=3000)
    ) == to_multiset(expected)


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(seed=4)
    texts += [*texts[::3], *texts[::7], texts[0].upper(), "", "", None]
    filled_texts = [text or "" for text in texts]
    degrees = Counter(
        chain(*all_links([shingles(text, 5) for text in filled_texts], 80))
    )
    expected = [
        (i, component, filled_texts.index(filled_texts[i]) if size else i, degrees[i])
        for i, size, component, _ in cluster_by_brute_force(
            filled_texts, JaccardThreshold()
        )
    ]
    docs = documents(spark, [*enumerate(texts), *[(None, "without an id")] * 2])
    result = link_counts(
        with_extra_columns(docs, "copies", "n_links", "text_id"), tile_shingles=2000
    )
    assert to_multiset(result) == to_multiset(expected + [(None, None, None, 1)] * 2)


def test_shared_boilerplate_produces_no_candidates(spark):
    rows = [
        (node, 221, 1, f"{generate_text(0, 25)} {generate_text(node, 200)}")
        for node in range(1, 200)
    ]
    sets_df = make_df(
        spark, rows, "node BIGINT, size BIGINT, copies BIGINT, text STRING"
    )
    with scratch_tables(sets_df, "test") as store:
        assert candidates.find_candidate_sets(
            sets_df, JaccardThreshold(), store
        ).isEmpty()


def test_signatures_are_independent_of_other_rows_in_batch():
    def get_last_row_signatures(batch_size: int) -> list[int]:
        texts = [generate_text(seed, 50) for seed in reversed(range(batch_size))]
        batch = pa.record_batch(
            {"node": range(batch_size), "size": [46] * batch_size, "text": texts}
        )
        signatures, postings = Segments(batch, JaccardThreshold()).subsets()
        return signatures[postings["node"] == batch_size - 1].tolist()

    assert (
        get_last_row_signatures(1)
        == get_last_row_signatures(3)
        == get_last_row_signatures(700)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for size in (5, 10, 20, 35, 40, 80, 160, 320, 1280):
        for seed, overlap in ((size, size * 4 // 5), (size + 1, size * 4 // 5 - 1)):
            words = generate_text(seed, size + 4).split()
            texts += [" ".join(words), " ".join(words[: overlap + 4])]
    result = (
        near_duplicate_groups(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_size for row in result] == [2, 2, 1, 1] * 9


def test_handles_null_ids_duplicates_and_column_collisions(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    text_c = generate_text(3, 60)
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (9, f"{text_a.upper()} end"),
        (4, text_b),
        (None, text_c),
        (7, ""),
        (7, ""),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "digest", "row", "size", "component_id"
    )
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(
        [
            (None, 56, 4, 4),
            (4, 56, 4, 4),
            (4, 56, 4, 4),
            (9, 57, 4, 4),
            (4, 56, 4, 1),
            (None, 56, None, 1),
        ]
        + [(7, 0, 7, 1)] * 2
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(4, text_a), (4, text_b), (None, text_c), (7, ""), (7, "")]
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, link_counts])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
