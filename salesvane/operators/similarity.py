"""Set similarity join: find the pairs that meet a Jaccard threshold without a cross join.

1. Identical sets are deduplicated, then expanded back to their owners at the end.
2. Prefix filter: with items ordered by ascending frequency, two similar sets must share an item in
   their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
   Sets are joined only on prefix items, so near-universal items generate no candidates.
3. Bitmap filter: a short bitmap per set prunes most false positives in the join, before any shuffle
   (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins", 2017).
4. Verification: the overlap of each remaining pair is counted exactly, in bounded chunks of items.

No step introduces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from salesvane.functions.numbers import Number, exact
from salesvane.operators.joins import skew_safe_join, tiled_join
from salesvane.operators.ranking import numbered
from salesvane.sources.staging import self_contained, stage

ITEMS_PER_CHUNK = 4096

_BITMAP_COLUMNS = ["bits0", "bits1", "bits2", "bits3"]


@self_contained
def similar_sets(
    members: DataFrame,
    threshold: Number,
    min_size: int = 1,
    chunk_items: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Return similar pairs ``owner < other_owner`` with their ``shared`` count and ``similarity``.

    ``members`` has the columns ``owner`` and ``item``, and may contain duplicates. Sets with fewer
    than ``min_size`` items are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(exact(threshold))
    members = stage(members.distinct())
    owners_df = stage(_assign_set_ids(members, min_size))
    distinct_sets_df = owners_df.filter(col("owner") == col("set_id"))
    joined_df = skew_safe_join(members, distinct_sets_df, ["owner"], spread_by=["item"])
    set_items_df = stage(joined_df.select("set_id", "size", *_BITMAP_COLUMNS, "item"))

    matches_df = _count_shared_items(
        _generate_candidate_pairs(set_items_df, min_similarity),
        set_items_df,
        chunk_items,
    ).filter(_meets_similarity_threshold(col("shared"), col("sizes"), min_similarity))
    return _expand_to_owner_pairs(matches_df, owners_df).select(
        least("owner", "other_owner").alias("owner"),
        greatest("owner", "other_owner").alias("other_owner"),
        "shared",
        (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
    )


def _meets_similarity_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _add_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def _assign_set_ids(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set size, bitmap and ``set_id`` (the lowest owner with the same set)."""
    bit_index = pmod(F.hash("item"), 64 * len(_BITMAP_COLUMNS))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = [
        bit_xor(when(shiftright(bit_index, 6) == word_index, mask).otherwise(0)).alias(
            name
        )
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    ]
    digests = [
        bit_xor(xxhash64(lit(name), "item")).alias(name) for name in ("high", "low")
    ]
    signatures_df = stage(
        members.groupBy("owner")
        .agg(count("*").alias("size"), *digests, *bitmap)
        .filter(col("size") >= min_size)
    )
    dedup_keys = ["size", "high", "low"]
    set_ids_df = signatures_df.groupBy(*dedup_keys).agg(F.min("owner").alias("set_id"))
    return skew_safe_join(
        signatures_df, set_ids_df, dedup_keys, spread_by=["owner"]
    ).drop("high", "low")


def _generate_candidate_pairs(
    set_items_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the set pairs that pass the prefix and bitmap filters, with ``size <= other_size``."""
    frequencies_df = set_items_df.groupBy("item").agg(count("*").alias("frequency"))
    with_frequency_df = skew_safe_join(
        set_items_df, frequencies_df, ["item"], spread_by=["set_id"]
    )
    ranked_df = numbered(with_frequency_df, ["frequency", "item"], ["set_id"])

    # If this is the rarest item two sets share, their overlap is at most this item plus later ones.
    size = col("size")
    remaining = col("remaining")
    probe_prefix_df = stage(
        ranked_df.withColumn("remaining", size - col("position") + 1)
        .filter(
            (col("frequency") > 1)
            & _meets_similarity_threshold(remaining, size + remaining, threshold)
        )
        .select("item", "set_id", "size", "remaining", *_BITMAP_COLUMNS)
    )
    index_prefix_df = probe_prefix_df.filter(
        _meets_similarity_threshold(remaining, size * 2, threshold)
    )
    prefix_matches_df = tiled_join(
        index_prefix_df, _add_other_prefix(probe_prefix_df, "item"), "item"
    )

    # Each bit that differs between the bitmaps implies an item that is in only one of the sets.
    total_size = size + col("other_size")
    hamming_distance = sum(
        bit_count(col(c).bitwiseXOR(col(f"other_{c}"))) for c in _BITMAP_COLUMNS
    )
    is_smaller = (size < col("other_size")) | (
        (size == col("other_size")) & (col("set_id") < col("other_set_id"))
    )
    return (
        prefix_matches_df.filter(is_smaller)
        .filter(
            _meets_similarity_threshold(
                least(remaining, "other_remaining"), total_size, threshold
            )
        )
        .filter(
            _meets_similarity_threshold(
                shiftright(total_size - hamming_distance, 1), total_size, threshold
            )
        )
        .select("set_id", "size", "other_set_id", "other_size")
        .distinct()
    )


def _count_shared_items(
    candidates_df: DataFrame, set_items_df: DataFrame, chunk_items: int
) -> DataFrame:
    """Return each candidate pair's overlap (``shared``) and combined size (``sizes``).

    Large sets are hashed into a power-of-two number of chunks, so each chunk of the larger set in
    a pair can overlap only one chunk of the smaller set.
    """

    def chunk_count(size_col: str) -> Column:
        exponent = greatest(ceil(log2(col(size_col) / chunk_items)), lit(0))
        return F.pow(2, exponent).cast("int")

    chunks = set_items_df.groupBy(
        "set_id", pmod(F.hash("item"), chunk_count("size")).alias("chunk")
    )
    chunks = chunks.agg(collect_list("item").alias("items"))
    other_chunk_ids = sequence(lit(0), chunk_count("other_size") - 1)
    return (
        candidates_df.withColumn("other_chunk", explode(other_chunk_ids))
        .withColumn("chunk", col("other_chunk") % chunk_count("size"))
        .join(chunks, ["set_id", "chunk"])
        .join(_add_other_prefix(chunks), ["other_set_id", "other_chunk"])
        .groupBy(
            "set_id", "other_set_id", (col("size") + col("other_size")).alias("sizes")
        )
        .agg(F.sum(F.size(array_intersect("items", "other_items"))).alias("shared"))
    )


def _expand_to_owner_pairs(matches_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, and add the pairs of owners with identical sets."""
    duplicates_df = (
        owners_df.filter(col("owner") != col("set_id"))
        .select("set_id", "size")
        .distinct()
    )
    if duplicates_df.isEmpty():
        return matches_df.withColumnsRenamed(
            {"set_id": "owner", "other_set_id": "other_owner"}
        )
    self_pairs_df = duplicates_df.select("set_id", "set_id", col("size") * 2, "size")
    owners_df = owners_df.select("set_id", "owner")
    left_expanded_df = stage(
        tiled_join(stage(matches_df.union(self_pairs_df)), owners_df, "set_id")
    )
    return tiled_join(
        left_expanded_df, _add_other_prefix(owners_df), "other_set_id"
    ).filter(
        (col("set_id") != col("other_set_id")) | (col("owner") < col("other_owner"))
    )
