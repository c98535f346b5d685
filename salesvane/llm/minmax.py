"""Executor-side routines for near-duplicate detection: shingling, signatures and comparison."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesvane.llm.batches import hash_strings, lists, split_words

SIGNATURE_TYPE = "struct<size: long, digest: binary, buckets: array<long>>"

# Permutations per LSH band. Each contributes both its minimum and its maximum.
_PERMUTATIONS_PER_BAND = 3

_SHINGLE_BATCH_SIZE = 1024
_BITMAP_BITS_PER_SHINGLE = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinMaxHasher:
    """Min-max hashing of word shingles (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

    Under a permutation, the maxima of two sets collide with the same probability as their minima.
    Keeping both halves the permutations needed for a signature and slightly lowers its variance.

    Texts are near duplicates if their shingle sets have Jaccard similarity at least ``threshold``.
    The number of LSH bands is chosen to keep the false negative rate below ``miss_rate``.
    """

    def __init__(
        self, shingle_words: int = 5, threshold: float = 0.8, miss_rate: float = 1e-6
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
            raise ValueError(
                "a shingle needs a word; threshold and miss rate lie between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        band_miss_prob = max(1 - threshold ** (2 * _PERMUTATIONS_PER_BAND), miss_rate)
        self.bands = math.ceil(math.log(miss_rate) / math.log(band_miss_prob))
        rng = np.random.default_rng(0)
        num_permutations = self.bands * _PERMUTATIONS_PER_BAND
        self._factors = (
            rng.integers(2**32, size=(num_permutations, 1), dtype=np.uint32) | 1
        )
        self._band_weights = rng.integers(
            2**64, size=(num_permutations, 2), dtype=np.uint64
        )

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.codes]
        for start, end in pairwise(words.bounds.tolist()):
            width = max(1, min(self.shingle_words, end - start))
            count = end - start - width + 1
            shingles = hashes[start : start + count].copy()
            for offset in range(start + 1, start + width):
                shingles *= _ODD_MULTIPLIER
                shingles += hashes[offset : offset + count]
            shingles ^= shingles >> np.uint64(32)
            shingles.sort()
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the min-max signature of a shingle set, one (min, max) row per permutation."""
        values = shingles.astype(np.uint32) | 1
        min_max = np.tile(np.array([2**32 - 1, 0], np.uint32), (len(self._factors), 1))
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * values[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_max[:, 0], permuted.min(axis=1), out=min_max[:, 0])
            np.maximum(min_max[:, 1], permuted.max(axis=1), out=min_max[:, 1])
        return min_max

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set ``size``, 128-bit ``digest`` and LSH bucket per band."""
        sizes, digests = [], []
        buckets = np.empty((len(texts), self.bands), np.uint64)
        for row, shingles in enumerate(self.shingle_hashes(texts)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            weighted = self.signature(shingles) * self._band_weights
            buckets[row] = weighted.reshape(self.bands, -1).sum(axis=1)
        columns = [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            lists(
                buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.bands
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "buckets"])

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        """Return the list of shingle hashes for each text."""
        shingle_sets = [
            shingles.view(np.int64) for shingles in self.shingle_hashes(texts)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    def bitmaps(self, texts: pa.Array) -> pa.Array:
        """Return a power-of-two-sized bitmap per text, where each shingle toggles its hashed bit.

        The Hamming distance between two bitmaps is a close lower bound on the size of the symmetric
        difference of their shingle sets.
        """
        bitmaps = []
        for shingles in self.shingle_hashes(texts):
            num_bits = max(
                256, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length()
            )
            flip_counts = np.bincount(
                shingles.view(np.int64) & (num_bits - 1), minlength=num_bits
            )
            bitmaps.append(np.packbits(flip_counts & 1).tobytes())
        return pa.array(bitmaps, pa.binary())

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Return whether each pair meets the threshold, using exact Jaccard on unhashed shingles."""
        matches, cached_text = [], None
        for text, other_text in zip(texts.to_pylist(), other_texts.to_pylist()):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = self._shingles(other_text)
            shingles = self._shingles(text)
            overlap = len(shingles & other_shingles)
            matches.append(
                overlap
                >= self.threshold * (len(shingles) + len(other_shingles) - overlap)
            )
        return pa.array(matches, pa.bool_())

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


def find_candidate_pairs(
    tile: pa.Table, threshold: Fraction, only_spanning: bool
) -> pa.Table:
    """Return the node pairs in a tile that are in different components and pass the bitmap filter.

    A tile holds either two blocks of an LSH bucket, compared with each other, or one block compared
    with itself. With ``only_spanning``, only a minimum spanning forest by Hamming distance is
    returned, so a thousand near duplicates yield 999 pairs instead of half a million.
    """
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, sizes, blocks = (tile[name].to_numpy() for name in ("node", "size", "block"))
    components = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    is_single_block = tile["low"][0] == tile["high"][0]
    numer = threshold.numerator
    denom = threshold.denominator
    window_ends = np.searchsorted(sizes, sizes * denom // numer, side="right")

    pairs, width = [np.empty((3, 0), np.int64)], 0
    for row in range(len(nodes) - 1):
        if len(bitmaps[row]) != width:
            # XOR-fold longer bitmaps to this width, which is equivalent to building them at it.
            width, offset = len(bitmaps[row]), row
            folded = np.stack(
                [np.bitwise_xor.reduce(b.reshape(-1, width)) for b in bitmaps[row:]]
            )
        window = slice(row + 1, window_ends[row])
        is_eligible = components[window] != components[row]
        is_eligible &= is_single_block | (blocks[window] != blocks[row])
        candidates = row + 1 + np.flatnonzero(is_eligible)
        if len(candidates):
            popcounts = np.bitwise_count(
                folded[candidates - offset] ^ folded[row - offset]
            )
            distances = popcounts.sum(axis=1, dtype=np.int64)
            is_close = distances * (denom + numer) <= (denom - numer) * (
                sizes[candidates] + sizes[row]
            )
            if is_close.any():
                pairs.append(
                    np.stack(
                        [
                            np.full(is_close.sum(), row),
                            candidates[is_close],
                            distances[is_close],
                        ]
                    )
                )
    left, right, distances = np.concatenate(pairs, axis=1)
    if only_spanning:
        order = np.argsort(distances, kind="stable")
        forest_edges = order[
            _spanning_forest(components[left[order]], components[right[order]])
        ]
        left = left[forest_edges]
        right = right[forest_edges]
    endpoints = np.sort([nodes[left], nodes[right]], axis=0)
    return pa.table({"node": endpoints[1], "partner": endpoints[0]})


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the edge indices of a spanning forest, using Kruskal's algorithm in input order."""
    labels = np.arange(max(left.max(initial=0), right.max(initial=0)) + 1)
    forest_edges, pending = [], np.arange(len(left))
    while len(pending):
        for edge in pending[: len(labels)].tolist():
            left_label = labels[left[edge]]
            right_label = labels[right[edge]]
            if left_label != right_label:
                labels[labels == right_label] = left_label
                forest_edges.append(edge)
        pending = pending[labels[left[pending]] != labels[right[pending]]]
    return np.array(forest_edges, np.int64)
