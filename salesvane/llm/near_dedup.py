"""Near-duplicate detection using min-max hashing, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest share an LSH bucket when a
band of their signatures matches. A bucket can hold a third of the corpus, so its pairs are never
fully enumerated. Edges are found in three passes, each only between still disconnected components.

1. Compare every member with its bucket's leader. This resolves typical near-duplicate clusters of
   any size in linear time.
2. Split buckets that still span multiple components into bounded-size tiles. In each tile, use
   bitmaps to prune pairs that cannot reach the threshold, then verify a spanning forest of the rest.
3. If any of those pairs failed verification, verify all pairs that pass the bitmap filter.

The resulting components are the same as if every pair in every bucket had been verified.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from salesvane.llm.batches import text_udf
from salesvane.llm.documents import join_document_results, document_key
from salesvane.llm.minmax import SIGNATURE_TYPE, MinMaxHasher, find_candidate_pairs
from salesvane.operators.components import connected_components
from salesvane.operators.joins import skew_safe_join, unique_column_name
from salesvane.sources.staging import mark_materialized, self_contained, stage

# Approximate rows per block when comparing bucket members. Does not affect the result.
BLOCK_ROWS = 1024


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near duplicates transitively, by default on 5-word shingles at Jaccard 0.8.

    Adds ``n_shingles``, the size of the document's shingle set; ``component_id``, the smallest id
    in its cluster; and ``kept``, true for the document with that id. A-Z are lowercased, and a text
    shorter than one shingle is treated as a single shingle.

    A text that is null or has no words has no shingles and matches nothing. A null id represents
    its cluster only if there is no other id. Rows with the same id and text are kept or dropped
    together. Other columns pass through, and empty input produces an empty result.
    """

    def build_output_columns(group: Column) -> dict[str, Column]:
        return {
            "n_shingles": group["size"],
            "component_id": group["keeper"]["doc_id"],
            "kept": group["key"] == group["keeper"],
        }

    return join_document_results(
        docs,
        _find_duplicate_groups(docs, hasher or MinMaxHasher(), block_rows),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher | None = None
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` cluster, preserving the input schema."""
    groups = _find_duplicate_groups(docs, hasher or MinMaxHasher(), BLOCK_ROWS)
    key_col = unique_column_name("_key", docs)
    canonical_keys = groups.filter("key = keeper").select(col("key").alias(key_col))
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col).drop(key_col)


@self_contained
def _find_duplicate_groups(
    docs: DataFrame, hasher: MinMaxHasher, block_rows: int
) -> DataFrame:
    """Return each document's ``key``, shingle set ``size`` and canonical key (``keeper``)."""
    texts = docs.select(document_key().alias("key"), "text")
    signature_udf = text_udf(hasher.sign, SIGNATURE_TYPE)
    signatures = stage(
        texts.select("key", signature_udf("text").alias("signed")).select(
            "key", "signed.*"
        )
    )

    # Each node is a distinct shingle set. Staging the table keeps the generated ids stable.
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    nodes = stage(
        signatures.filter("size > 0")
        .groupBy("digest", "size", "buckets")
        .agg(F.min(sort_key).alias("claim"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, hasher, block_rows)
    linked_nodes = stage(nodes.select("node", "claim").join(components, "node"))
    min_sort_keys = linked_nodes.groupBy("component").agg(F.min("claim").alias("best"))
    linked_nodes = skew_safe_join(
        linked_nodes, min_sort_keys, ["component"], spread_by=["node"]
    )
    canonical_keys = nodes.join(
        linked_nodes.select("node", "best"), "node", "left"
    ).select("digest", coalesce("best.key", "claim.key").alias("keeper"))
    doc_digests = signatures.select("key", "size", "digest")
    return (
        skew_safe_join(
            doc_digests, canonical_keys, ["digest"], "left", spread_by=["key"]
        )
        .select("key", "size", coalesce("keeper", "key").alias("keeper"))
        .distinct()
    )


@self_contained
def _find_components(
    nodes: DataFrame, texts: DataFrame, hasher: MinMaxHasher, block_rows: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge."""
    members = _find_shared_buckets(nodes)
    candidates = _load_candidate_texts(
        texts, nodes.join(members, "node", "left_semi"), hasher
    )

    leader_pairs = members.filter("node != leader").select(
        "node", col("leader").alias("partner")
    )
    checked_pairs = _verify_pairs(leader_pairs.distinct(), candidates, hasher)
    components = connected_components(checked_pairs.filter("linked"), "node", "partner")

    members = members.filter("node != leader").select("bucket", "node")
    for spanning_forest_only in (True, False):
        members = _find_unresolved_members(members.select("bucket", "node"), components)
        if spanning_forest_only:
            members = _prune_isolated_members(members, candidates, hasher, block_rows)
        if members.isEmpty():
            break
        pairs = _generate_tiled_pairs(
            members, candidates, hasher, block_rows, spanning_forest_only
        )
        pairs = stage(
            pairs.distinct().join(checked_pairs, ["node", "partner"], "left_anti")
        )
        if pairs.isEmpty():
            continue
        checked_pairs = checked_pairs.union(_verify_pairs(pairs, candidates, hasher))
        components = connected_components(
            checked_pairs.filter("linked"), "node", "partner"
        )
    return components


@self_contained
def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's lowest node as ``leader``."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    return skew_safe_join(members, leaders, ["bucket"], spread_by=["node"])


@self_contained
def _load_candidate_texts(
    texts: DataFrame, nodes: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Load one text and its bitmap per node, so later passes do not rescan the corpus."""
    node_keys = stage(nodes.select("node", "size", col("claim.key").alias("key")))
    node_texts = (
        texts.join(node_keys.hint("merge"), "key").drop("key").dropDuplicates(["node"])
    )
    return node_texts.withColumn("bitmap", text_udf(hasher.bitmaps, "binary")("text"))


@self_contained
def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Flag each ``node`` and lower-id ``partner`` as ``linked`` if they meet the threshold."""
    left_df = stage(pairs.join(candidates.select("node", "text"), "node"))
    right_df = mark_materialized(
        candidates.select("node", "text").toDF("partner", "other")
    )
    is_match = text_udf(hasher.confirm, "boolean")("text", "other")
    text_pairs = skew_safe_join(left_df, right_df, ["partner"], spread_by=["node"])
    return text_pairs.select("node", "partner", is_match.alias("linked"))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row has its ``component``, the bucket's largest component (``core``), and the number of
    bucket members ``inside`` and ``outside`` that component.
    """
    labeled = members.join(components, "node", "left")
    labeled = stage(labeled.withColumn("component", coalesce("component", "node")))
    bucket_stats = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("core"),
            F.max("count").alias("inside"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        .filter("outside > 0")
    )
    return stage(skew_safe_join(labeled, bucket_stats, ["bucket"], spread_by=["node"]))


def _prune_isolated_members(
    members: DataFrame, candidates: DataFrame, hasher: MinMaxHasher, block_rows: int
) -> DataFrame:
    """Remove members of oversized buckets that provably have no near duplicate in the bucket.

    A shared passage or heavily edited template can fill a bucket with texts below the threshold.
    Shingle counts give an upper bound on Jaccard similarity in linear time: shingles unique to one
    member are in no intersection, but add to the union with even the smallest partner.
    """
    hot_members = members.filter(col("outside") > block_rows).select("bucket", "node")
    if hot_members.isEmpty():
        return members
    shingles = explode(text_udf(hasher.list_shingles, "array<long>")("text"))
    unique_shingle_counts = (
        candidates.join(hot_members.select("node").distinct(), "node")
        .select("node", shingles.alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    hot_members = stage(hot_members.join(candidates.select("node", "size"), "node"))
    min_sizes = hot_members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    max_intersection = col("size") - col("own")
    threshold = hasher.threshold
    min_union = col("own") + greatest("smallest", max_intersection)
    isolated = (
        skew_safe_join(hot_members, min_sizes, ["bucket"], spread_by=["node"])
        .join(unique_shingle_counts, "node")
        .filter(
            max_intersection * threshold.denominator < min_union * threshold.numerator
        )
    )
    remaining = stage(members.join(isolated, ["bucket", "node"], "left_anti"))
    components = remaining.select("node", "component").distinct()
    return _find_unresolved_members(remaining.select("bucket", "node"), components)


def _generate_tiled_pairs(
    members: DataFrame,
    candidates: DataFrame,
    hasher: MinMaxHasher,
    block_rows: int,
    spanning_forest_only: bool,
) -> DataFrame:
    """Generate candidate pairs to verify from the unresolved buckets.

    A small bucket is a single block. In a large bucket, the core (largest component) gets separate
    blocks, numbered last, which need not be compared with each other. Each pair of blocks forms a
    tile of bounded size.
    """
    is_large = col("inside") + col("outside") > block_rows
    num_outer_blocks = ceil(col("outside") / block_rows)
    num_core_blocks = when(is_large, ceil(col("inside") / block_rows)).otherwise(0)
    in_core = is_large & (col("component") == col("core"))
    node_hash = xxhash64("node")
    core_block = when(in_core, num_outer_blocks + pmod(node_hash, num_core_blocks))
    block = coalesce(core_block, pmod(node_hash, num_outer_blocks))
    num_tiles = num_outer_blocks + when(in_core, 0).otherwise(num_core_blocks)
    threshold = hasher.threshold

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        return find_candidate_pairs(tile, threshold, spanning_forest_only)

    return (
        members.join(candidates.select("node", "size", "bitmap"), "node")
        .withColumns(
            {"block": block, "other": explode(sequence(lit(0), num_tiles - 1))}
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("bucket", "low", "high", "block", "node", "component", "size", "bitmap")
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_pairs, "node long, partner long")
    )
