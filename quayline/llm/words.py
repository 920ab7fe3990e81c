"""Dictionary-encode the words in a batch of texts so that each distinct word is processed once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayline.llm.arrays import (
    find_first_occurrences,
    lengths_to_offsets,
    owners,
    to_python_list,
    row_sums,
)


class WordBatch:
    """Dictionary-encoded words: word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``doc[i]``."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()[is_word].astype(np.int64)
        self.counts = row_sums(
            is_word, lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        )
        self.offsets = lengths_to_offsets(self.counts)
        self.doc = owners(self.counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one number or boolean per vocabulary entry) over the words of each text."""
        return row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike ``ids``, hashes are stable across batches."""
        entries = to_python_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def windows(
        self, ngram_size: int, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word n-gram's start position and the index of the first matching n-gram.

        N-grams never span texts. They match if they have the same words and their texts have the same
        group in ``groups``. By default, each text is its own group.
        """
        starts = np.flatnonzero(self.remaining() >= ngram_size)
        key_columns = [
            self._groups(starts, groups),
            *(self.ids[starts + offset] for offset in range(ngram_size)),
        ]
        return starts, find_first_occurrences(key_columns)

    def distinct_windows(
        self, ngram_size: int, groups: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the distinct word n-grams in each group."""
        starts, first_occurrences = self.windows(ngram_size, groups)
        distinct_starts = starts[first_occurrences == np.arange(len(starts))]
        return np.bincount(
            self._groups(distinct_starts, groups), minlength=len(self.counts)
        )

    def _groups(
        self, word_indices: np.ndarray, groups: np.ndarray | None
    ) -> np.ndarray:
        return (
            self.doc[word_indices] if groups is None else groups[self.doc[word_indices]]
        )
