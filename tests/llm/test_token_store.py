import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayline.llm import perfect_hash, queries, token_store
from quayline.llm.arrays import mix
from quayline.llm.corpus import tokenizer_path
from quayline.llm.text_encoder import TextEncoder
from quayline.llm.token_files import TokenFiles
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_extra_columns
from tests.support import to_multiset

WORD_TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER_FILE)


def reference_token_ids(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 50_000])
def test_perfect_hash_fills_every_slot_once(size):
    keys = mix(np.arange(size))
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [
        *map(chr, range(0x380)),
        *string.printable * 9,
        *" \n'" * 99,
        *["'re", "<|endoftext|>", "J\u030c"] * 30,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(10_000)
    ]
    ids, offsets = TextEncoder(
        Tokenizer.from_file(WORD_TOKENIZER_PATH).to_str()
    ).encode(pa.array(texts))
    assert [
        [*row.tolist(), 1] for row in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(WORD_TOKENIZER_PATH, texts)


def test_indexed_tokens_match_reference_tokenizer(spark, corpus, texts):
    expected, offset = [], 0
    for doc_id, ids in zip(
        texts, reference_token_ids(WORD_TOKENIZER_PATH, texts.values())
    ):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert to_multiset(queries.indexed_tokens(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize(
    "tokenizer", [WORD_TOKENIZER_PATH, tokenizer_path("byte_bpe_50k.json")]
)
def test_shards_contain_raw_ids_and_index_finds_only_stored_keys(
    spark, tmp_path, tokenizer
):
    root = tmp_path / "token store"
    docs_df = documents(
        spark, [(10 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    token_store.write_tokens(
        docs_df, str(root), tokenizer, end_id=1, shards=3, keys_per_index_part=1
    )
    expected = reference_token_ids(tokenizer, EDGE_CASE_TEXTS)
    payload = np.concatenate(
        [np.fromfile(root / f"ids/{shard}.bin", "<u2") for shard in range(3)]
    )
    assert payload.tolist() == sum(expected, [])

    files = TokenFiles.open(str(root))
    assert [files.get(10 * i).tolist() for i in range(len(EDGE_CASE_TEXTS))] == expected
    assert all(files.get(missing_id) is None for missing_id in range(-99, 200, 2))
    keys_df = spark.range(-5, 25).toDF("doc_id")
    assert sorted(
        row.doc_id for row in token_store.lookup_tokens(keys_df, files).collect()
    ) == [0, 10, 20]


def test_stores_null_and_duplicate_ids_but_deduplicates_index(spark, tmp_path):
    docs_df = with_extra_columns(
        documents(spark, [(5, "b c"), (5, "a"), (5, "a"), (None, "x")]), "shard", "ids"
    )
    files = token_store.write_tokens(
        docs_df, str(tmp_path / "store"), WORD_TOKENIZER_PATH, end_id=70_000
    )
    scanned_df = token_store.scan_tokens(spark, files).select(
        "doc_id", "start", "n_tokens"
    )
    assert to_multiset(scanned_df) == to_multiset(
        [(None, 0, 2), (5, 2, 2), (5, 4, 2), (5, 6, 3)]
    )
    assert to_multiset(
        token_store.lookup_tokens(docs_df, files).select("doc_id", "start")
    ) == to_multiset([(5, 2)])
    assert files.get(5)[-1] == 70_000


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    files = token_store.write_tokens(
        documents(spark, []), str(tmp_path / "store"), WORD_TOKENIZER_PATH, end_id=1
    )
    assert files.get(1) is None
    assert token_store.scan_tokens(spark, files).collect() == []
    assert token_store.lookup_tokens(documents(spark, [(1, "")]), files).collect() == []
    with pytest.raises(FileExistsError):
        token_store.write_tokens(
            documents(spark, []), str(tmp_path / "store"), WORD_TOKENIZER_PATH, end_id=1
        )
