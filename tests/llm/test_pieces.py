import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quayline.llm import pieces, queries
from quayline.llm.arrays import flat_bytes, lengths_to_offsets
from quayline.llm.corpus import tokenizer_path
from quayline.llm.piece_model import PrefixEncoder
from quayline.llm.word_cache import WordCache
from tests.llm.support import documents, with_extra_columns
from tests.support import to_multiset, make_df

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(pieces.Vocabulary.read(MODEL_PATH))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_sentencepiece(spark, corpus, texts, library):
    expected = []
    for doc_id, text in texts.items():
        ids = library.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
        )
    assert to_multiset(queries.piece_round_trip(spark, corpus)) == to_multiset(expected)


def test_encoding_random_piece_sequences_matches_sentencepiece(codec, library):
    rng = random.Random(1)
    fragments = [library.id_to_piece(i) for i in range(len(library))] + [
        " ",
        "\n",
        "aa",
        "==",
        "𝔘",
    ] * 2000
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [char * length for char in " -=a.\n" for length in range(70)]
    ids, offsets = codec.encode(pa.array(texts), add_end=False)
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == library.encode(
        texts
    )


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_reference_bpe_with_tied_scores(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        }
    )
    vocabulary = {
        token: (token_id, float(rng.randint(0, 4)))
        for token_id, token in enumerate(tokens)
    }

    def encode_with_reference_bpe(symbols: list[str]) -> list[int]:
        while merge_positions := [
            i
            for i in range(len(symbols) - 1)
            if symbols[i] + symbols[i + 1] in vocabulary
        ]:
            best = max(
                merge_positions,
                key=lambda i: vocabulary[symbols[i] + symbols[i + 1]][1],
            )
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return [vocabulary[symbol][0] for symbol in symbols]

    encoder = PrefixEncoder(vocabulary, byte_ids=[])
    for _ in range(100):
        letters = rng.choices("ab", k=rng.randint(1, 25))
        assert encoder.encode("".join(letters)) == encode_with_reference_bpe(letters)


def test_decoding_random_ids_matches_sentencepiece(codec, library):
    rng = random.Random(2)
    euro_byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in "€ ".encode()]
    choices = [
        0,
        1,
        2,
        *euro_byte_ids,
        *library.encode("a  b"),
        library.piece_to_id("▁▁"),
    ]
    for _ in range(2000):
        rows = [rng.choices(choices, k=rng.randint(0, 5)) for _ in range(2)]
        ids = np.array(rows[0] + rows[1], np.int32)
        decoded = codec.decode(
            ids, lengths_to_offsets(np.array([len(row) for row in rows]))
        )
        assert decoded.to_pylist() == [
            library.decode(row) if row else "" for row in rows
        ], rows


def test_decodes_ids_column_and_treats_nulls_as_empty(spark, library):
    df = make_df(
        spark,
        [(library.encode("a b"),), (None,), ([],), ([None, 264],)],
        "ids ARRAY<INT>",
    )
    assert [row.decoded for row in pieces.decode(df, MODEL_PATH).collect()] == [
        "a b",
        "",
        "",
        "a",
    ]


def test_decode_rejects_out_of_vocabulary_id(codec):
    with pytest.raises(ValueError, match="ids must lie"):
        codec.decode(np.array([32_000], np.int32), np.array([0, 1]))


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(None, "a"), (1, None), (1, None)]), "IDS", "col"
    )
    encoded = pieces.encode(docs, MODEL_PATH)
    assert encoded.columns == ["doc_id", "text", "col", "a.b", "ids"]
    assert to_multiset(
        (row.doc_id, *row.ids) for row in encoded.collect()
    ) == to_multiset([(None, 264, 2), (1, 2), (1, 2)])
    assert pieces.encode(documents(spark, []), MODEL_PATH).collect() == []


def test_word_cache_encodes_correctly_when_full():
    cache = WordCache(flat_bytes, ",", capacity=4)
    for text in ["a b  c\nd e f", "f e, g h i j", "a j"]:
        assert bytes(cache.encode(pa.array([text]))[0].tolist()).decode() == text
