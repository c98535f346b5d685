"""Viterbi segmentation for the rare very long word, such as a horizontal rule of hyphens.

The fold-based implementation accumulates full paths, so its cost is quadratic in word length. This
fallback stores only a backpointer per position (the length of the last piece on its best path),
which takes linear time and memory.
"""

import functools
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from salesvane.llm.piece_model import (
    RANK_UNIT,
    TOKEN_STEP,
    UNKNOWN_PENALTY,
    apply_merges,
)

# Maximum number of piece pairs cached while segmenting one word.
_PAIR_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class LongWordSegmenter:
    """Tokenize words of any length to the same ids as the lattice. Fields come from the model."""

    pieces: pa.Table
    byte_ids: list[int]

    def segment(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        return pa.array(map(self._token_ids, words.to_pylist()), pa.list_(pa.int32()))

    def _token_ids(self, word: str) -> list[int]:
        has_costs = "cost" in self.pieces.column_names
        last_lengths = (
            self._cheapest_endings(word) if has_costs else self._merged_endings(word)
        )
        reversed_ids, end = [], len(word)
        while end:
            piece = word[end - last_lengths[end] : end]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids += [
                    self.byte_ids[byte] for byte in reversed(piece.encode())
                ]
            end -= len(piece)
        return reversed_ids[::-1]

    def _merged_endings(self, word: str) -> array:
        """Return the length of the last BPE piece for each prefix of ``word``.

        BPE yields the unique segmentation in which every adjacent pair re-encodes to itself.
        """

        @functools.lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            boundaries, _ = apply_merges(left + right, self._ranks)
            return boundaries[1:-1] == [len(left)]

        last_lengths = array("H", [0])
        for end in range(1, len(word) + 1):
            for piece in self._edges_into(word, end):
                start = end - len(piece)
                if start == 0 or is_valid_pair(
                    word[start - last_lengths[start] : start], piece
                ):
                    last_lengths.append(len(piece))
                    break
        return last_lengths

    def _cheapest_endings(self, word: str) -> array:
        unknown_cost = max(self._costs.values()) + UNKNOWN_PENALTY
        last_lengths = array("H", [0])
        recent_costs = deque([0.0], self._longest_piece)
        for end in range(1, len(word) + 1):
            cost, length = min(
                (
                    recent_costs[-len(piece)] + self._costs.get(piece, unknown_cost),
                    len(piece),
                )
                for piece in self._edges_into(word, end)
            )
            recent_costs.append(cost)
            last_lengths.append(length)
        return last_lengths

    def _edges_into(self, word: str, end: int) -> Iterator[str]:
        """Yield the pieces ending at ``end``, longest first, always including the last character."""
        for start in range(max(end - self._longest_piece, 0), end - 1):
            if (piece := word[start:end]) in self._ids:
                yield piece
        yield word[end - 1]

    @functools.cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece: steps[-1] - TOKEN_STEP for piece, steps in self._by_piece("steps")
        }

    @functools.cached_property
    def _ranks(self) -> dict[str, int]:
        merged = (
            (piece, steps) for piece, steps in self._by_piece("steps") if len(piece) > 1
        )
        return {piece: steps[-2] // RANK_UNIT for piece, steps in merged}

    @functools.cached_property
    def _costs(self) -> dict[str, float]:
        return dict(self._by_piece("cost"))

    @functools.cached_property
    def _longest_piece(self) -> int:
        return max(map(len, self._ids))

    def _by_piece(self, column: str) -> Iterator[tuple]:
        return zip(self.pieces["piece"].to_pylist(), self.pieces[column].to_pylist())
