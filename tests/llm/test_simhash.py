import hashlib
import random
import re
from itertools import combinations
from statistics import mean

import pytest
import xxhash

from quayline.llm import queries, simhash
from quayline.llm.corpus import WORD_PATTERN
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset, data_folder, make_df


def reference_simhash(text: str) -> int:
    bit_weights = [0] * 64
    for term in set(re.findall(WORD_PATTERN, text.lower())):
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        weight = min(len(term), 12)
        for bit in range(64):
            bit_weights[bit] += weight if term_hash >> bit & 1 else -weight
    return sum(1 << bit for bit in range(64) if bit_weights[bit] > 0)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_query_matches_reference_implementation(spark, corpus, texts):
    ids = list(texts)
    fingerprints = {key: reference_simhash(text) for key, text in texts.items()}
    expected = []
    for index, doc_id in enumerate(ids):
        text, fingerprint, adjacent_id = (
            texts[doc_id],
            fingerprints[doc_id],
            ids[index - 1],
        )
        edited = (
            text[: len(text) - len(text) // 3] + texts[adjacent_id][: len(text) // 3]
        )
        edited_fingerprint = reference_simhash(edited)
        neighbour_ids = [
            other_id
            for other_id in ids
            if (fingerprint ^ fingerprints[other_id]).bit_count() <= 3
        ]
        expected.append(
            (
                doc_id,
                len(text),
                hashlib.sha256(edited.encode()).hexdigest(),
                f"{fingerprint:016x}",
                f"{edited_fingerprint:016x}",
            )
            + tuple(
                1 - (fingerprint ^ other).bit_count() / 64
                for other in (edited_fingerprint, fingerprints[adjacent_id])
            )
            + (len(neighbour_ids) - 1, min(neighbour_ids))
        )
    assert to_multiset(queries.fingerprint_likeness(spark, corpus)) == to_multiset(
        expected
    )


def test_document_is_more_similar_to_edited_copy_than_to_another_document(spark):
    rows = queries.fingerprint_likeness(spark, data_folder("sf0.001")).collect()
    assert mean(row.near_edited > row.near_next for row in rows) > 0.95


@pytest.mark.parametrize(
    ("radius", "blocks", "tile_rows"), [(3, 6, 512), (3, 4, 16), (5, 7, 40)]
)
def test_finds_exactly_the_pairs_within_hamming_radius(
    spark, radius, blocks, tile_rows
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for c in centres * 100
    }
    expected = [
        (*sorted((to_signed_int64(a), to_signed_int64(b))), (a ^ b).bit_count())
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    fingerprints_df = make_df(
        spark, [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint BIGINT"
    )
    pairs = simhash.find_near_duplicate_pairs(
        fingerprints_df, radius, blocks, tile_rows
    )
    assert to_multiset(
        pairs.select("a.fingerprint", "b.fingerprint", "distance")
    ) == to_multiset(expected)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    docs = documents(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (1, text_b),
            (None, text_a.upper()),
            (2, None),
            (2, " "),
        ],
    )
    fingerprints_df = simhash.fingerprints(
        with_extra_columns(docs, "fingerprint", "term", "weight")
    )
    assert_no_python_udfs(fingerprints_df)
    hash_a = to_signed_int64(reference_simhash(text_a))
    hash_b = to_signed_int64(reference_simhash(text_b))
    result = simhash.with_neighbours(
        with_extra_columns(fingerprints_df, "copies", "salt", "n_neighbours")
    )
    assert to_multiset(
        result.select("doc_id", "fingerprint", "n_neighbours", "first_neighbour_id")
    ) == to_multiset(
        [
            (1, hash_a, 2, 1),
            (1, hash_a, 2, 1),
            (1, hash_b, 0, 1),
            (None, hash_a, 2, 1),
            (2, 0, 1, 2),
            (2, 0, 1, 2),
        ]
    )
    assert (
        simhash.with_neighbours(simhash.fingerprints(documents(spark, []))).collect()
        == []
    )
