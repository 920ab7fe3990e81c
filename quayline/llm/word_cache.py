"""Word-level encoding cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayline.llm.arrays import to_binary_array, flat_bytes, to_python_list

# Encodes strings as a flat array of token ids plus the offsets that delimit each string.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MAX_CACHED_WORD_LENGTH = 48


class WordCache:
    """A caching ``Encoder`` that splits texts into words and passes only cache misses to ``encode_words``.

    Texts are split before each line feed, each run of spaces, and each ASCII ``punctuation`` character
    that follows an ASCII letter, since a trailing comma would otherwise cause a miss for a cached word.
    """

    def __init__(
        self, encode_words: Encoder, punctuation: str, capacity: int = 1_000_000
    ):
        self._encode_words = encode_words
        self._is_sign = np.isin(np.arange(256), list(punctuation.encode()))
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flat_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.append(data == ord("\n"), True)
        is_boundary[1:-1] |= (
            is_space[1:] & ~is_space[:-1]
            | self._is_sign.take(data[1:]) & is_letter[:-1]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed_ids = pa.array(
            list(map(self._known.get, to_python_list(words))), pa.large_binary()
        )
        new_words = words.filter(packed_ids.is_null())
        ids, offsets = self._encode_words(new_words.cast(pa.large_string()))
        new_packed_ids = to_binary_array(ids.astype(np.int32), 4 * offsets)
        is_cacheable = pc.binary_length(new_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        self._known.update(
            compress(
                zip(to_python_list(new_words), to_python_list(new_packed_ids)),
                is_cacheable.tolist(),
            )
        )
        return pc.replace_with_mask(packed_ids, packed_ids.is_null(), new_packed_ids)


def append_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
