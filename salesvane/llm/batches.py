"""Helpers for processing Arrow batches of text with NumPy in size-bounded chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are tens of times larger than the input text, so it is processed in chunks.
CHUNK_BYTES = 2 << 20

# The JVM and the Python worker hold several copies of a batch and its results in memory.
BATCH_BYTES = 8 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup table indexed by byte value: true if the byte can be part of a word.
NON_WHITESPACE_MASK = np.array([not bytes([value]).isspace() for value in range(256)])


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.

    The setting is not restored, because plans are evaluated lazily. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, so that reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through libc, and glibc only releases those pages on request.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices covering about ``CHUNK_BYTES`` each. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, end)
    release_memory()


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the first column of each batch in chunks, replacing nulls with empty strings."""
    for batch in batches:
        texts = batch.column(0)
        yield from (
            texts[chunk_slice].fill_null("") for chunk_slice in iter_chunk_slices(texts)
        )


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk of texts, treating nulls as empty.

    Any additional columns are sliced at the same row boundaries.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            func(
                texts[chunk_slice].fill_null(""),
                *(column[chunk_slice] for column in extra_columns),
            )
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def running_total(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``values`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(values)])


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh3_64_intdigest, strings, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(strings))


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Those of text ``i`` are ``distinct[codes[bounds[i]:bounds[i+1]]]``.

    This lets expensive per-word operations run once per distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def encode_words_from_offsets(
    data: np.ndarray, word_starts: np.ndarray, bounds: np.ndarray
) -> EncodedWords:
    """Dictionary-encode the words concatenated in ``data``, given their start offsets."""
    encoded = from_byte_buffers(
        data, np.append(word_starts, len(data))
    ).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> EncodedWords:
    """Split each text into words, defined as maximal runs of bytes in ``word_byte_mask``."""
    data, offsets = to_byte_buffers(texts)
    is_word_byte = word_byte_mask.take(data)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_word_start[text_starts] = is_word_byte[text_starts]
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return encode_words_from_offsets(
        data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte]), bounds
    )
