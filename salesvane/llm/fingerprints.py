"""Compact MinHash fingerprints for estimating the similarity of two texts.

- Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its
  minimum (Li, Owen and Zhang, "One Permutation Hashing", 2012).
- An empty bin copies the first non-empty bin in its own probe sequence (Shrivastava, "Optimal
  Densification for Fast and Accurate Minwise Hashing", 2017).
- Only a few low bits of each bin are stored. These can collide by chance, which the estimator
  corrects for (Li and König, "b-Bit Minwise Hashing", 2010).

A fingerprint is computed from its text using only built-in expressions, so no shuffle is needed.
"""

import functools
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from salesvane.llm.documents import WORD_REGEX, bind_once, index_range

# Shingle hashes are even numbers of this many bits, so an odd sentinel can mark an empty bin.
_HASH_BITS = 63

# Number of independent probes to try before falling back to a scan of all bins.
_FREE_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints of ``bins * bits`` bits over shingles of ``shingle_words`` words.

    The defaults give 128 bytes, and estimate similarity with a standard error of at most 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "a shingle needs a word, and a bin keeps 1, 2, 4, 8 or 16 bits"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                "the bins must be a power of two that fills at least 64 bits"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the packed fingerprint of the full text as an array of longs.

        ASCII case and whitespace differences are ignored. A text shorter than one shingle is treated
        as a single shingle. So is null or empty text, which only matches other null or empty text.
        """
        densified = bind_once(
            self._bin_minima(self._shingle_hashes(text)), self._densify
        )
        return bind_once(densified, self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << bit_offset for bit_offset in range(0, 64, self.bits))

        def count_differing_bins(a: Column, b: Column) -> Column:
            difference = a.bitwiseXOR(b)
            if self.bits == 1:
                return bit_count(difference)
            shifted = (
                shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            any_bit_set = functools.reduce(lambda x, y: x.bitwiseOR(y), shifted)
            return bit_count(any_bit_set.bitwiseAND(low_bit_mask))

        counts = zip_with(left, right, count_differing_bins)
        num_differing = aggregate(counts, lit(0), lambda acc, count: acc + count)
        estimate = 1 - num_differing / (self.bins * (1 - 2.0**-self.bits))
        return bind_once(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, text: Column) -> Column:
        lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        words = regexp_extract_all(coalesce(lowercased, lit("")), lit(WORD_REGEX), 0)

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                full_hash = xxhash64(
                    F.slice(word_hashes, start + 1, self.shingle_words)
                )
                return full_hash.bitwiseAND(2**_HASH_BITS - 2)

            num_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
            return transform(index_range(num_shingles), hash_shingle)

        return bind_once(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash. An empty bin gets its upper bound, an odd sentinel."""
        shift = _HASH_BITS - (self.bins.bit_length() - 1)
        bin_ids = index_range(lit(self.bins)).cast("array<long>")
        sentinels = transform(
            bin_ids, lambda bin_id: shiftleft(bin_id, shift) + (2**shift - 1)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value.bitwiseXOR(get(sorted_hashes, index - 1)) >= 2**shift
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        return bind_once(sort_array(concat(hashes, sentinels)), take_first_per_bin)

    def _densify(self, minima: Column) -> Column:
        """Fill the empty bins and keep the low bits of every bin.

        Each value is rehashed with its destination bin id. Otherwise, chance collisions would be
        correlated across bins that copy the same value, causing many false matches on short texts.
        """

        def null_if_empty(value: Column) -> Column:
            return when(value.bitwiseAND(1) == 0, value)

        def fill_bins(source_bins: Column) -> Column:
            def compute_bin_bits(bin_min: Column, bin_id: Column) -> Column:
                probes = [
                    null_if_empty(
                        minima[F.hash(bin_id, lit(-attempt)).bitwiseAND(self.bins - 1)]
                    )
                    for attempt in range(1, _FREE_PROBES + 1)
                ]
                # Pack the probe priority into the high bits and the source bin id into the low bits.
                priorities = transform(
                    source_bins, lambda j: F.hash(bin_id, j).bitwiseAND(-self.bins) + j
                )
                fallback = minima[array_min(priorities).bitwiseAND(self.bins - 1)]
                value = coalesce(null_if_empty(bin_min), *probes, fallback)
                return xxhash64(value, bin_id).bitwiseAND(2**self.bits - 1)

            return transform(minima, compute_bin_bits)

        non_empty_bins = F.filter(
            index_range(lit(self.bins)),
            lambda bin_id: minima[bin_id].bitwiseAND(1) == 0,
        )
        return bind_once(non_empty_bins, fill_bins)

    def _pack(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(index: Column) -> Column:
            return aggregate(
                F.slice(values, index * bins_per_long + 1, bins_per_long),
                lit(0).cast("long"),
                lambda acc, value: shiftleft(acc, self.bits).bitwiseOR(value),
            )

        return transform(index_range(lit(self.bins // bins_per_long)), pack_long)


def add_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each document's full text.

    It depends only on the text, so equal texts and duplicate rows get equal fingerprints. Null text
    is treated as empty. Other columns pass through, and empty input returns an empty result.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(col("text")))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_chunks = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(hex_chunks, ""))
