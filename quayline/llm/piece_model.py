"""SentencePiece BPE using dynamic programming over prefixes instead of a merge queue.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair, encoded on its own,
yields the same two pieces. Each prefix therefore has one possible last piece: the one ending there that is
compatible with the last piece of the preceding prefix. An Aho-Corasick automaton lists the candidates, one
pass fills the table, and backtracking recovers the ids. Runtime is linear in the text length.
"""

import math
import re
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayline.llm.arrays import (
    to_binary_array,
    flat_bytes,
    flatten_lists,
    to_python_list,
    row_sums,
)

SPACE_MARK = "▁"

_MAX_CACHED_PAIRS = 500_000
_NO_MERGE_SCORE = -math.inf
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PrefixEncoder:
    """BPE encoder. ``pieces`` maps each non-special piece, with literal spaces, to its id and score."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._texts = {piece_id: piece for piece, (piece_id, _) in pieces.items()}
        self._byte_ids = byte_ids
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._verdicts: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, (piece_id, _) in pieces.items():
            self._automaton.add_word(piece, (piece_id, len(piece)))
        self._automaton.make_automaton()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_lists(list(map(self.encode, to_python_list(texts))))

    def encode(self, text: str) -> list[int]:
        # last_ids[n] is the id of the last piece of text[:n], or -1 at the start and after an unknown character.
        last_ids = [-1] * (len(text) + 1)
        pair_cache = self._verdicts
        for pos, (piece_id, length) in self._automaton.iter(text):
            if last_ids[pos + 1] < 0:
                prev_id = last_ids[pos + 1 - length]
                is_compatible = pair_cache.get(prev_id << 24 | piece_id)
                if is_compatible or (
                    is_compatible is None and self._judge(prev_id, piece_id)
                ):
                    last_ids[pos + 1] = piece_id

        ids, end = [], len(text)
        while end:
            if (piece_id := last_ids[end]) < 0:
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
                end -= 1
            else:
                ids.append(piece_id)
                end -= len(self._texts[piece_id])
        return ids[::-1]

    def _judge(self, left_id: int, right_id: int) -> bool:
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        is_reachable = self._history(right_id)[-1][0] == self._texts[right_id]
        is_compatible = is_reachable and (
            left_id < 0 or self._stay_apart(left_id, right_id)
        )
        self._verdicts[left_id << 24 | right_id] = is_compatible
        return is_compatible

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay the merges of two adjacent pieces and return True if no merge crosses their boundary."""
        left_steps = iter(self._history(left_id))
        right_steps = iter(self._history(right_id))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as ``(first symbol, last symbol, next merge score)`` per step.

        The highest-scoring pair merges first, with ties going to the leftmost.
        """
        if piece_id not in self._histories:
            symbols, steps = list(self._texts[piece_id]), []
            while True:
                scores = [
                    self._scores.get(a + b, _NO_MERGE_SCORE)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=_NO_MERGE_SCORE)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == _NO_MERGE_SCORE:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


class PieceDecoder:
    """Decoder for piece ids. ``surfaces`` holds the bytes for each id and is empty for control ids."""

    def __init__(self, surfaces: list[bytes], byte_ids: list[int], unknown_id: int):
        self._size = len(surfaces)
        self._is_control = np.array([not surface for surface in surfaces])
        self._is_byte = np.isin(np.arange(self._size), byte_ids)
        literal_ids = {*byte_ids, unknown_id}
        # The table's second half is for a text's first piece, and omits the leading space added by encoding.
        initial_surfaces = [
            text if i in literal_ids else text.removeprefix(b" ")
            for i, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"ids must lie between 0 and {self._size - 1}")
        is_control = self._is_control[ids]
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[first_positions[first_positions < offsets[1:]]] += self._size

        surfaces = self._surfaces.take(surface_indices)
        data, piece_offsets = flat_bytes(surfaces)
        texts = to_binary_array(data, piece_offsets[offsets])
        is_byte_after_control = np.append(
            False, is_control[:-1] & self._is_byte[ids[1:]]
        )[: len(ids)]
        if not row_sums(is_byte_after_control, offsets).any():
            try:
                return pc.cast(texts, pa.large_string())
            except pa.ArrowInvalid:
                pass
        row_slices = map(slice, offsets[:-1], offsets[1:])
        return pa.array(
            [self._repaired(ids[row], surfaces[row]) for row in row_slices],
            pa.large_string(),
        )

    def _repaired(self, ids: np.ndarray, surfaces: pa.Array) -> str:
        """Decode each run of byte ids separately, replacing every invalid UTF-8 byte with U+FFFD."""
        runs = groupby(
            zip(self._is_byte[ids], surfaces.to_pylist()), key=lambda entry: entry[0]
        )
        texts = (
            b"".join(surface for _, surface in run).decode(errors="surrogateescape")
            for _, run in runs
        )
        return _ESCAPED_BYTE_PATTERN.sub("�", "".join(texts))
