"""Exact deduplication that assigns ids to text blocks, so hash collisions cannot affect results.

Uses the doubling algorithm of Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns
in Strings, Trees and Arrays" (1972). Texts are split into fixed-size blocks, which are sorted so that
equal blocks get the same integer id (the ``name`` column). Adjacent ids are then paired and assigned
new ids in the same way, until each text has a single id. Two texts end with the same id at the same
level only if they are equal.

The texts are shuffled once. Each subsequent level has half as many ids as the previous one.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    posexplode_outer,
    shiftright,
    size,
    when,
    xxhash64,
)

from salesvane.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    lists,
    running_total,
    text_udf,
)
from salesvane.llm.documents import join_document_results, document_key
from salesvane.operators.joins import skew_safe_join
from salesvane.sources.staging import self_contained, stage

BLOCK_BYTES = 4096

# Each task allocates ids from its own disjoint range of this size.
_IDS_PER_TASK = 2**36


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose full texts are identical, ignoring ASCII case.

    Adds ``keep_id``, the largest id in the group; ``group_size``, the group's row count; and
    ``kept``, true for the document to retain.

    Null text equals empty text. A null id sorts first, so it is kept only if all ids in its group
    are null. Rows with the same id and text all count towards the size, and are kept or dropped
    together. Other columns pass through, and empty input returns an empty result.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")

    def build_result_columns(group: Column) -> dict[str, Column]:
        return {
            "keep_id": group["keeper"]["doc_id"],
            "group_size": group["group_size"],
            "kept": group["key"] == group["keeper"],
        }

    return join_document_results(
        docs, _find_duplicate_groups(docs, block_bytes), build_result_columns
    )


@self_contained
def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    text_ids = text_identities(docs, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.max("key").alias("keeper"), F.sum("rows").alias("group_size")
    )
    return skew_safe_join(text_ids, groups, ["level", "name"], spread_by=["key"])


@self_contained
def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the row count (``rows``) and text id (``level``, ``name``) for each document ``key``.

    Ids are only comparable within a single call.
    """
    split_udf = text_udf(
        functools.partial(_split_into_blocks, block_bytes=block_bytes), "array<binary>"
    )
    values_df = docs.select(
        document_key().alias("key"), split_udf("text").alias("blocks")
    ).select(
        "key",
        lit(1).cast("long").alias("rows"),
        size("blocks").alias("width"),
        posexplode_outer("blocks").alias("place", "value"),
    )
    resolved_dfs = []
    for level in itertools.count():
        ids_df = _assign_value_ids(values_df)
        resolved_df = ids_df.filter("width = 1")
        resolved_dfs.append(
            resolved_df.select("key", "rows", lit(level).alias("level"), "name")
        )
        pending_df = ids_df.filter("width > 1")
        if pending_df.isEmpty():
            break
        values_df = _pair_adjacent_ids(pending_df)
    text_ids = functools.reduce(DataFrame.union, resolved_dfs)
    return text_ids.groupBy("key", "level", "name").agg(F.sum("rows").alias("rows"))


def _split_into_blocks(texts: pa.Array, block_bytes: int) -> pa.Array:
    """Lowercase each text and split it into blocks. An empty text produces one empty block."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
    list_offsets = running_total(block_counts)
    block_indices = np.arange(list_offsets[-1]) - np.repeat(
        list_offsets[:-1], block_counts
    )
    block_starts = np.repeat(offsets[:-1], block_counts) + block_indices * block_bytes
    return lists(
        from_byte_buffers(data, np.append(block_starts, len(data))).cast(pa.binary()),
        list_offsets,
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Build the next level's values by pairing each id at an even position with the next, if any."""
    is_left = col("place") % 2 == 0
    left_id, right_id = (
        F.max(when(condition, col("name"))) for condition in (is_left, ~is_left)
    )
    return ids_df.groupBy(
        "key",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("place", 1).alias("place"),
    ).agg(
        F.sum(when(is_left, col("rows"))).alias("rows"),
        concat_ws(" ", left_id, right_id).cast("binary").alias("value"),
    )


def _assign_value_ids(values_df: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id (``name``) that is unique to each distinct value.

    Rows are sorted by hash and then by value, so the hash is only used for routing. The range
    partitioning also includes the document key and position, which spreads a skewed value across
    tasks. Each task gives that value a different id, and these ids are reconciled afterwards using
    the few values at batch boundaries.
    """
    sorted_df = (
        values_df.select(
            "key", "rows", "width", "place", xxhash64("value").alias("hash"), "value"
        )
        .repartitionByRange("hash", "key.hash", "key.doc_id", "place")
        .sortWithinPartitions("hash", "value")
    )
    schema = sorted_df.withColumnsRenamed({"hash": "name", "value": "seam"}).schema
    local_ids_df = stage(sorted_df.mapInArrow(_assign_run_ids, schema.toNullable()))
    id_mapping_df = (
        local_ids_df.filter(isnotnull("seam"))
        .select("name", F.min("name").over(Window.partitionBy("seam")).alias("shared"))
        .filter("shared < name")
    )
    return (
        local_ids_df.join(stage(id_mapping_df), "name", "left")
        .withColumn("name", coalesce("shared", "name"))
        .drop("seam", "shared")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal values in each sorted batch.

    Only a value with the batch's first or last hash can also occur in another batch. Each such
    boundary value is emitted once in the ``seam`` column.
    """
    last_id = TaskContext.get().partitionId() * _IDS_PER_TASK
    for batch in batches:
        hashes = batch["hash"].to_numpy()
        values = batch["value"]
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(True, value_changed)
        ids = last_id + np.cumsum(is_run_start)
        last_id = ids[-1]
        is_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        boundary_values = values.take(
            pa.array(np.arange(len(values)), mask=~is_boundary)
        )
        output_batch = batch.drop_columns(["hash", "value"])
        yield output_batch.append_column("name", pa.array(ids)).append_column(
            "seam", boundary_values
        )
