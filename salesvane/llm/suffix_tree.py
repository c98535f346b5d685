"""Vectorized batch scoring with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). Each node is a context,
i.e. a sequence of preceding words. A node is retained only if its next-word distribution diverges
enough from that of its suffix, and each word is predicted from the longest matching context.

Each node stores its frequent successors and backs off to its suffix for all other words, sharing
the remaining probability proportionally. A word's log probability is therefore its root log
probability plus one correction per node on the path to the longest matching context. For a whole
text this is a sum with one term per n-gram, so the terms can be looked up in any order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesvane.llm.batches import find_sorted, to_byte_buffers, lists, running_total
from salesvane.llm.key_filter import KeyFilter

# A symbol is a 64-bit word hash or one of these sentinels. START is only used as a context.
START, END = 0, 1

SCORE_TYPE = (
    "struct<tokens: long, known: long, root: double, gain: double, rare: array<long>>"
)

# Additive smoothing applied to every count at the root.
ROOT_SMOOTHING = 0.1

# Successor counts are reduced by DISCOUNT and smoothed with SUFFIX_DRAWS pseudocounts drawn from
# the suffix's distribution.
DISCOUNT = 0.9
SUFFIX_DRAWS = 10

# Hashing is vectorized for words of up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SymbolBatch(NamedTuple):
    """Concatenated symbol ``keys``, START to END for each text, with text offsets in ``bounds``."""

    keys: np.ndarray
    bounds: np.ndarray


def encode_symbols(texts: pa.Array) -> SymbolBatch:
    """Lowercase the texts, split them on whitespace and encode the words as symbols."""
    data, offsets = to_byte_buffers(
        pc.binary_replace_slice(pc.ascii_lower(texts), 0, 0, " ")
    )
    data = np.append(data, np.full(8, ord(" "), np.uint8))
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    word_hashes = _hash_words(data, starts, ends - starts)
    bounds = np.searchsorted(starts, offsets)
    keys = np.insert(
        word_hashes, np.repeat(bounds, 2)[1:-1], np.tile([START, END], len(texts))
    )
    return SymbolBatch(keys, bounds + 2 * np.arange(len(bounds)))


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each word.

    Words are read in 8-byte blocks, so ``data`` needs 8 bytes of padding after the last word.
    """
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_block(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        excess_bits = 8 * np.maximum(offset + 8 - lengths[word_indices], 0)
        return blocks[starts[word_indices] + offset] << excess_bits.view(np.uint64)

    hashes = _mix_bits(read_block(slice(None), 0) + _ODD_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = _mix_bits(hashes[pending] + read_block(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    return hashes.view(np.int64) + lengths


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned values in place so that every output bit depends on all input bits."""
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values ^= values >> 30
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def hash_sequences(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute each n-gram's 64-bit key from the keys of its context and suffix.

    The context omits the last symbol and the suffix omits the first. A unigram's key is its symbol.
    """
    combined = (contexts.view(np.uint64) + 1) * _ODD_MULTIPLIER + suffixes.view(
        np.uint64
    )
    return _mix_bits(combined).view(np.int64)


def candidates(
    frequent: KeyFilter, length: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return context and suffix keys of ``length`` symbols where both may be in ``frequent``."""
    symbols = encode_symbols(texts)
    *_, (keys, is_valid) = _iter_sequence_keys(symbols, length)
    is_candidate = is_valid & frequent.may_hold(keys)
    positions = np.flatnonzero(
        is_candidate[:-1] & is_candidate[1:] & (symbols.keys[1:] != START)
    )
    return keys[positions], keys[positions + 1]


@dataclass(frozen=True)
class SuffixTree:
    """The model's most frequent entries, sorted by ``keys``, and a membership filter of all entries.

    ``tokens`` is the corpus token count, and ``unseen`` is the root log10 probability of an
    out-of-vocabulary word. A known word's lift is its root log10 probability minus ``unseen``.
    All other entries have a lift of 0.
    """

    tokens: int
    unseen: float
    max_context: int
    listed: KeyFilter
    keys: np.ndarray
    lifts: np.ndarray
    gains: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute a partial score for each text using only the in-memory entries.

        Each struct holds the number of ``tokens``, how many of them are ``known`` in memory, their
        ``root`` log10 probability with the rest treated as unseen, the ``gain`` from contexts, and
        the ``rare`` keys that still need to be looked up.
        """
        symbols = encode_symbols(texts)
        levels = list(_iter_sequence_keys(symbols, self.max_context + 1))
        is_candidate = np.column_stack(
            [is_valid & self.listed.may_hold(keys) for keys, is_valid in levels]
        )
        lookup_keys = np.column_stack([keys for keys, _ in levels])[is_candidate]
        bounds = running_total(is_candidate.ravel())[symbols.bounds * len(levels)]
        unique_keys, codes = np.unique(lookup_keys, return_inverse=True)
        entry_ids = find_sorted(self.keys, unique_keys)[codes]
        is_rare = entry_ids < 0
        token_counts = np.diff(symbols.bounds) - 1
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))[~is_rare]
        matched_ids = entry_ids[~is_rare]
        lifts = self.lifts[matched_ids]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, minlength=len(texts)).astype(
                np.float64
            )

        columns = {
            "tokens": pa.array(token_counts),
            "known": pa.array(sum_per_text(lifts > 0).astype(np.int64)),
            "root": pa.array(token_counts * self.unseen + sum_per_text(lifts)),
            "gain": pa.array(sum_per_text(self.gains[matched_ids])),
            "rare": lists(lookup_keys[is_rare], running_total(is_rare)[bounds]),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _iter_sequence_keys(
    symbols: SymbolBatch, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the key ending at each position and a validity mask.

    An n-gram is valid if it does not cross a text boundary.
    """
    keys = symbols.keys
    is_valid = np.ones(len(symbols.keys), bool)
    yield keys, is_valid
    for _ in range(max_length - 1):
        keys = hash_sequences(np.roll(keys, 1), keys)
        is_valid = np.roll(is_valid, 1) & (symbols.keys != START)
        yield keys, is_valid
