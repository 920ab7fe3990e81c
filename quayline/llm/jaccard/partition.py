"""Signatures of shingle sets, from a partition of the universe of shingles.

Sets of 2**b to 2**(b+1) - 1 shingles form band b, and each band hashes shingles into its own number of
segments. Two similar sets differ in at most some ``H`` shingles. Give each segment 0, 1 or 2 units, and
``H + 1`` in all: by the pigeonhole principle there is a segment in which the sets differ by less than its
units. So they have the same subset there, or one's subset is the other's less one shingle. A set is
signed in its own band and in the lower ones that can hold a partner.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayline.llm.arrays import (
    find_first_occurrences,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    scale,
)
from quayline.llm.words import WordBatch

# ``spare`` is how many units a set can leave unused in a band, with one or with two to a segment.
_OWNER = [("node", "<i8"), ("band", "i1"), ("spare", "<i4")]
SUBSET_POSTING = np.dtype(
    [("signature", "<i4"), *_OWNER, ("segments", "<i4"), ("shortened", "?")]
)
NEIGHBOURHOOD_POSTING = np.dtype(
    [
        ("signature", "<i8"),
        ("segment", "<i4"),
        *_OWNER,
        ("size", "<i4"),
        ("oddness", "<f8"),
        ("shortened", "?"),
    ]
)

# Fills up a text that is shorter than a shingle. No lower-cased text has this word.
_PADDING = " A"


@dataclass(frozen=True)
class JaccardThreshold:
    """Sets of ``shingle_words``-word shingles link if they share ``percent`` of their union or more."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "need a percentage from 1 to 100 and at least one word to a shingle"
            )

    def links(self, common, size, other_size):
        """Works on numbers, arrays and columns alike."""
        return 100 * common >= self.percent * (size + other_size - common)

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def words(self, texts: pa.Array) -> WordBatch:
        """The words with A to Z lower-cased. Every text with a word gets enough for one shingle."""
        lowered = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        heads = pc.ascii_split_whitespace(lowered, max_splits=self.shingle_words - 1)
        missing = self.shingle_words - pc.list_value_length(heads).to_numpy()
        padding = pc.binary_repeat(
            _PADDING, missing * (pc.binary_length(lowered).to_numpy() > 0)
        )
        return WordBatch(pc.binary_join_element_wise(lowered, padding, ""))

    def sizes(self, texts: pa.Array) -> np.ndarray:
        return self.words(texts).distinct_windows(self.shingle_words)


class Segments:
    """The segments of a batch of non-empty sets ``(node, size, text)``, in each band that they enter."""

    def __init__(self, sets: pa.RecordBatch, similarity: JaccardThreshold):
        self._sets = sets
        sizes = sets["size"].to_numpy()
        percent = similarity.percent
        lowest = _band(similarity.least_partner(sizes))
        n_bands = _band(sizes) - lowest + 1

        # An entry is one set in one band.
        self._row = owners(n_bands)
        self._band = concat_ranges(lowest, n_bands)
        size = sizes[self._row]
        top = 2 ** (self._band + 1) - 1
        self._to_smaller = (
            (size + np.minimum(size, top)) * (100 - percent) // (100 + percent)
        )
        self._to_any = np.where(
            size > top, self._to_smaller, size * (100 - percent) // percent
        )
        # A third more segments than the largest set needs leaves room to avoid the empty and the common.
        self._segments = 4 * (top * (100 - percent) // percent + 1) // 3 + 1
        self._entry, self._segment = owners(self._segments), concat_ranges(
            0, self._segments
        )

        shingles, offsets = _shingle_hashes(
            similarity.words(sets["text"]), similarity.shingle_words
        )
        lengths = np.diff(offsets)[self._row]
        shingles = shingles[concat_ranges(offsets[self._row], lengths)]
        first_segment = np.repeat(lengths_to_offsets(self._segments)[:-1], lengths)
        self._home = first_segment + scale(shingles, np.repeat(self._segments, lengths))
        # A subset is the sum of its members, so deleting one is a subtraction.
        self._members = mix(shingles)
        self._subsets = mix(self._segment << 6 | self._band[self._entry])
        np.add.at(self._subsets, self._home, self._members)

    def subsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Signatures and postings of each segment's subset, with room for partners of any size."""
        entries = self._entries(SUBSET_POSTING, self._segments - self._to_any - 1)
        entries["segments"] = self._segments
        return mix(self._subsets), entries.take(self._entry)

    def neighbourhoods(self) -> tuple[np.ndarray, np.ndarray]:
        """Those of each subset and all its one-deletions, with room for partners that are no larger."""
        entries = self._entries(
            NEIGHBOURHOOD_POSTING, 2 * self._segments - self._to_smaller - 1
        )
        for name in ("size", "oddness"):
            entries[name] = self._sets[name].to_numpy()[self._row]
        postings = entries.take(np.append(self._entry, self._entry[self._home]))
        postings["segment"] = np.append(self._segment, self._segment[self._home])
        postings["shortened"][len(self._entry) :] = True
        return (
            mix(np.append(self._subsets, self._subsets[self._home] - self._members)),
            postings,
        )

    def _entries(self, posting: np.dtype, spare: np.ndarray) -> np.ndarray:
        entries = np.zeros(len(self._row), posting)
        entries["node"] = self._sets["node"].to_numpy()[self._row]
        entries["band"], entries["spare"] = self._band, spare
        return entries


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _shingle_hashes(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, and the offsets between the texts.

    Shingles that collide bring two sets closer, which can add a candidate but never lose one.
    """
    starts = np.flatnonzero(words.remaining() >= width)
    word_hashes = words.hashes()
    doc = words.doc[starts]
    hashes = word_hashes[starts]
    for step in range(1, width):
        hashes = (hashes << 7 | hashes >> 57) + word_hashes[starts + step]
    is_first = find_first_occurrences([doc, hashes]) == np.arange(len(starts))
    return mix(hashes[is_first]), lengths_to_offsets(
        np.bincount(doc[is_first], minlength=len(words.counts))
    )
