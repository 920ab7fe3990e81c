"""Encode text to token ids and decode it back, matching the output of the SentencePiece library."""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from quayline.llm.arrays import lengths_to_offsets
from quayline.llm.corpus import sanitize_text
from quayline.llm.piece_model import SPACE_MARK, PieceDecoder, PrefixEncoder
from quayline.llm.tasks import cache_per_worker, with_computed_columns
from quayline.llm.word_cache import WordCache, append_id

_MAX_CACHED_WORDS = 400_000
_CROSS_WORD_PATTERN = re.compile("\n|[^ ] ")
_LETTER_BOUNDARY_PATTERN = re.compile("(?<=[A-Za-z])[^A-Za-z]")


@dataclass(frozen=True)
class Vocabulary:
    """A model's vocabulary as plain Python values, so only the driver needs the model file."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    end_id: int

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a BPE model with byte fallback and no normalization. Raise ``ValueError`` for any other model."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        special_surfaces |= {model.unk_id(): model.decode([model.unk_id()]).encode()}
        special_surfaces |= {i: b"" for i in range(len(model)) if model.is_control(i)}
        texts = [
            model.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(len(model))
        ]
        pieces = {
            text: (i, model.get_score(i))
            for i, text in enumerate(texts)
            if i not in special_surfaces
        }
        surfaces = [
            special_surfaces.get(i, text.encode()) for i, text in enumerate(texts)
        ]
        vocabulary = cls(pieces, surfaces, byte_ids, model.unk_id(), model.eos_id())

        sample_text = "  Ａ\tﬁ\n" + "".join(list(pieces)[::100]) + "  "
        if (
            any(map(_CROSS_WORD_PATTERN.search, pieces))
            or not set("".join(pieces)) <= pieces.keys()
            or Codec(vocabulary).encode(pa.array([sample_text]), False)[0].tolist()
            != model.encode(sample_text)
        ):
            raise ValueError(
                f"{path} is not a word-bounded BPE model with byte fallback and no normalizer"
            )
        return vocabulary


class Codec:
    """Batch encoder and decoder. Ids are stored in a flat array, with offsets marking text boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        encoder = PrefixEncoder(vocabulary.pieces, vocabulary.byte_ids)
        split_chars = set(string.punctuation).difference(
            _LETTER_BOUNDARY_PATTERN.findall(" ".join(vocabulary.pieces))
        )
        self._words = WordCache(
            encoder.encode_all, "".join(split_chars), _MAX_CACHED_WORDS
        )
        self._end_id = vocabulary.end_id
        self.decode = PieceDecoder(
            vocabulary.surfaces, vocabulary.byte_ids, vocabulary.unknown_id
        ).decode

    def encode(self, texts: pa.Array, add_end: bool) -> tuple[np.ndarray, np.ndarray]:
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        ids, offsets = self._words.encode(
            pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        )
        return append_id(ids, offsets, self._end_id) if add_end else (ids, offsets)


def encode(
    docs: DataFrame, model_path: str, add_end: bool = True, decode_again: bool = False
) -> DataFrame:
    """Add token ``ids`` to every row and, if ``decode_again`` is set, the round-tripped text as ``decoded``.

    Null or empty text yields only the EOS id (if ``add_end`` is set). Rows are encoded independently
    without a shuffle, so document ids may be null or duplicated.
    """
    get_codec = _broadcast_codec(docs, model_path)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = get_codec().encode(texts, add_end)
        columns = {"ids": pa.LargeListArray.from_arrays(offsets, ids)}
        return (
            columns | {"decoded": get_codec().decode(ids, offsets)}
            if decode_again
            else columns
        )

    schema = "ids ARRAY<INT>, decoded STRING" if decode_again else "ids ARRAY<INT>"
    return with_computed_columns(docs, sanitize_text(), encode_batch, schema)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists and null ids yield no text; out-of-range ids raise."""
    get_codec = _broadcast_codec(df, model_path)

    def decode_batch(id_lists: pa.Array) -> dict[str, pa.Array]:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return {"decoded": get_codec().decode(id_lists.flatten().to_numpy(), offsets)}

    return with_computed_columns(
        df, array_compact("ids"), decode_batch, "decoded STRING"
    )


def _broadcast_codec(df: DataFrame, model_path: str) -> Callable[[], Codec]:
    vocabulary = Vocabulary.read(model_path)
    return cache_per_worker(df.sparkSession, lambda: Codec(vocabulary))
