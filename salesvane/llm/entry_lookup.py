"""Look up and sum model entries per document when the model is too large to broadcast.

Exploding to one row per key occurrence would use several times the disk space of the texts. Instead,
each group of adjacent documents (the ``lot`` column) sends one array of keys to each model *bucket*
and receives one array of partial sums. Keys are deduplicated within a document, and each bucket
processes its requests as a stream, so a hot key cannot exhaust a task's memory.
"""

import functools
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col

from salesvane.functions.numbers import null_to_zero
from salesvane.llm.batches import find_sorted, lists, release_memory, running_total
from salesvane.sources.staging import stage

ROWS_PER_BATCH = 1 << 16

# Approximate maximum bucket size. Each task holds one bucket in memory, at 24 bytes per entry.
_ENTRIES_PER_BUCKET = 1_000_000
_DOCUMENTS_PER_GROUP = 2048

_SUM_COLUMNS = ("seen", "lift", "gain")
_VALUE_FIELDS = "lift array<double>, gain array<double>"
_ENTRY_SCHEMA = f"bucket int, key array<long>, {_VALUE_FIELDS}"
_REQUEST_SCHEMA = (
    "bucket int, key array<long>, place array<short>, times array<int>, lot long"
)
_RESPONSE_SCHEMA = (
    f"lot long, bucket int, place array<short>, seen array<int>, {_VALUE_FIELDS}"
)


class BucketedEntries(NamedTuple):
    """Model entries packed into ``lists`` of keys, lifts and gains, each within a single bucket."""

    lists: DataFrame
    buckets: int


def bucket_entries(entries: DataFrame, min_buckets: int) -> BucketedEntries:
    """Bucket and stage the entries so that they can be reused across ``summed_entries`` calls."""
    buckets = max(min_buckets, 1 + entries.count() // _ENTRIES_PER_BUCKET)
    bucketed_df = cast_entry_values(entries).mapInArrow(
        functools.partial(_partition_entries, buckets), _ENTRY_SCHEMA
    )
    return BucketedEntries(stage(bucketed_df), buckets)


def summed_entries(keys_df: DataFrame, entries: BucketedEntries) -> DataFrame:
    """Sum ``lift`` and ``gain`` over the ``rare`` keys of each ``row``, and count those ``seen``.

    A key counts as seen if its lift is positive. Rows with no matching entry are omitted. Values
    are summed in key order, so the results do not depend on row order.
    """
    requests = keys_df.mapInArrow(
        functools.partial(_build_lookup_requests, entries.buckets), _REQUEST_SCHEMA
    )
    return (
        entries.lists.unionByName(requests, allowMissingColumns=True)
        .repartitionById(entries.buckets, "bucket")
        .sortWithinPartitions(asc_nulls_first("lot"))
        .mapInArrow(_process_lookup_requests, _RESPONSE_SCHEMA)
        .groupBy("lot")
        .applyInArrow(
            _merge_partial_sums, "row long, seen long, lift double, gain double"
        )
    )


def cast_entry_values(entries: DataFrame) -> DataFrame:
    """Select ``key`` with ``lift`` and ``gain`` cast to double, replacing null values with 0."""
    value_columns = (
        null_to_zero(col(name).cast("double")).alias(name) for name in ("lift", "gain")
    )
    return entries.select("key", *value_columns)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition the keys, read as unsigned integers, into equal-width buckets."""
    return ((keys.view(np.uint64) >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def group_by_bucket(
    bucket_ids: np.ndarray, **columns: np.ndarray
) -> list[pa.RecordBatch]:
    """Collect each column into one list per bucket. ``bucket_ids`` must be sorted ascending."""
    bucket_sizes = np.bincount(bucket_ids)
    non_empty_buckets = np.flatnonzero(bucket_sizes)
    list_columns = {
        name: lists(values, running_total(bucket_sizes[non_empty_buckets]))
        for name, values in columns.items()
    }
    table = pa.table({"bucket": non_empty_buckets.astype(np.int32), **list_columns})
    return table.to_batches(1 + len(table) * ROWS_PER_BATCH // (len(bucket_ids) + 1))


def rebatch_columns(
    chunks: Iterator[tuple[np.ndarray, ...]], batch_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate the chunks column by column into batches of about ``batch_size`` rows."""
    buffered = []
    for chunk in chunks:
        buffered.append(chunk)
        if sum(len(columns[0]) for columns in buffered) >= batch_size:
            concatenated, buffered = list(map(np.concatenate, zip(*buffered))), []
            yield concatenated
    if buffered:
        yield list(map(np.concatenate, zip(*buffered)))


def _partition_entries(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (tuple(column.to_numpy() for column in batch.columns) for batch in batches)
    for keys, lifts, gains in rebatch_columns(chunks, _ENTRIES_PER_BUCKET):
        order = np.argsort(keys.view(np.uint64))
        keys = keys[order]
        lifts = lifts[order]
        gains = gains[order]
        yield from group_by_bucket(
            assign_buckets(keys, buckets), key=keys, lift=lifts, gain=gains
        )


def _build_lookup_requests(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield requests per group and bucket: each key, its document's index in the group, and its count."""
    for batch in batches:
        group_ids, doc_indices = np.divmod(
            batch["row"].to_numpy(), _DOCUMENTS_PER_GROUP
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_ids, prepend=-1)), len(group_ids)]
        ):
            rare_keys = batch["rare"][start:end]
            keys = rare_keys.flatten().to_numpy()
            key_doc_indices = np.repeat(
                doc_indices[start:end].astype(np.int16),
                rare_keys.value_lengths().to_numpy(),
            )
            order = np.argsort(keys.view(np.uint64), kind="stable")
            keys = keys[order]
            key_doc_indices = key_doc_indices[order]
            run_starts = np.flatnonzero(
                np.diff(keys, prepend=0) | np.diff(key_doc_indices, prepend=-1)
            )
            counts = np.diff(run_starts, append=len(keys)).astype(np.int32)
            keys = keys[run_starts]
            key_doc_indices = key_doc_indices[run_starts]
            for requests in group_by_bucket(
                assign_buckets(keys, buckets),
                key=keys,
                place=key_doc_indices,
                times=counts,
            ):
                yield requests.append_column(
                    "lot", pa.array(np.full(len(requests), group_ids[start]))
                )
    release_memory()


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's partial sums per request. Entry rows (null ``lot``) must come first."""
    entry_chunks, sorted_entries = [], None
    for batch in batches:
        num_entry_rows = batch["lot"].null_count
        if num_entry_rows:
            entry_chunks.append(
                [
                    batch[name][:num_entry_rows].flatten()
                    for name in ("key", "lift", "gain")
                ]
            )
        if entry_chunks and num_entry_rows < len(batch):
            if sorted_entries is None:
                columns = list(map(np.concatenate, zip(*entry_chunks)))
                order = np.argsort(columns[0])
                sorted_entries = [column[order] for column in columns]
            yield _sum_matched_entries(batch[num_entry_rows:], *sorted_entries)
    release_memory()


def _sum_matched_entries(
    requests: pa.RecordBatch, keys: np.ndarray, lifts: np.ndarray, gains: np.ndarray
) -> pa.RecordBatch:
    responses = []
    for request in zip(requests["key"], requests["place"], requests["times"]):
        lookup_keys, doc_indices, counts = (
            field.values.to_numpy() for field in request
        )
        entry_ids = find_sorted(keys, lookup_keys)
        doc_indices, counts, entry_ids = (
            doc_indices[entry_ids >= 0],
            counts[entry_ids >= 0],
            entry_ids[entry_ids >= 0],
        )
        matched_docs = np.flatnonzero(np.bincount(doc_indices))
        values = (lifts[entry_ids] > 0, lifts[entry_ids], gains[entry_ids])
        seen, *sums = (
            np.bincount(doc_indices, counts * v)[matched_docs].astype(np.float64)
            for v in values
        )
        responses.append((matched_docs.astype(np.int16), seen.astype(np.int32), *sums))
    offsets = running_total([len(response[0]) for response in responses])
    columns = [lists(np.concatenate(column), offsets) for column in zip(*responses)]
    column_names = ["lot", "bucket", "place", *_SUM_COLUMNS]
    return pa.record_batch(
        [requests["lot"], requests["bucket"], *columns], column_names
    )


def _merge_partial_sums(answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    doc_indices, *partial_sums = (
        answers[n].combine_chunks().flatten().to_numpy()
        for n in ("place", *_SUM_COLUMNS)
    )
    matched_docs = np.flatnonzero(np.bincount(doc_indices))
    seen, lift, gain = (
        np.bincount(doc_indices, values)[matched_docs].astype(np.float64)
        for values in partial_sums
    )
    row_ids = answers["lot"][0].as_py() * _DOCUMENTS_PER_GROUP + matched_docs
    return pa.table(
        {"row": row_ids, "seen": seen.astype(np.int64), "lift": lift, "gain": gain}
    )
