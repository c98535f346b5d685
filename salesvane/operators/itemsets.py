"""Frequent itemset mining with no limit on itemset size or basket count.

Itemsets grow by one item per level, and each level remains a DataFrame. A *projection* pairs an
itemset with the ``tail`` (the higher-sorting items) of a basket that contains it. Identical
projections are merged into one weighted row, and tails are pruned to the frequent extensions of the
parent itemset, so the data shrinks quickly. MLlib's FP-growth would instead load all of an item's
baskets into a single task's memory.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    posexplode_outer,
    size,
    sort_array,
)

from salesvane.operators.joins import skew_safe_join
from salesvane.sources.staging import self_contained, stage

# An itemset's frequent extensions are hashed into this many buckets, which bounds the row size.
_HASH_SLOTS = 1024


@self_contained
def frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted ``itemset`` whose support count (``baskets``) is at least ``min_baskets``.

    The input has one row per basket, with its distinct ``items`` as an array.
    """
    projections = baskets.select(
        F.slice("items", 1, 0).alias("itemset"),
        sort_array("items").alias("tail"),
        lit(1).alias("baskets"),
    )
    support = F.sum("baskets").alias("baskets")
    levels = []
    while True:
        projections = stage(projections.groupBy("itemset", "tail").agg(support))
        level = stage(
            projections.select("itemset", explode("tail").alias("item"), "baskets")
            .groupBy("itemset", "item")
            .agg(support)
            .filter(col("baskets") >= min_baskets)
        )
        levels.append(level)
        if level.isEmpty():
            break
        projections = _extend_itemsets(projections, level)
    extended = array_append("itemset", col("item")).alias("itemset")
    return reduce(DataFrame.union, levels).select(extended, "baskets")


def _extend_itemsets(projections: DataFrame, level: DataFrame) -> DataFrame:
    """Extend each itemset by each frequent tail item, keeping later frequent items as the tail.

    An infrequent item whose hash collides with a frequent one is kept here, and removed later by
    the support filter.
    """

    def hash_bucket(item: Column) -> Column:
        return F.hash(item).bitwiseAND(_HASH_SLOTS - 1)

    extensions = level.groupBy("itemset").agg(
        collect_set(hash_bucket(col("item"))).alias("slots")
    )
    pruned_tail = F.filter(
        "tail", lambda item: array_contains("slots", hash_bucket(item))
    )
    return (
        skew_safe_join(projections, extensions, ["itemset"], spread_by=["tail"])
        .select("itemset", pruned_tail.alias("tail"), "baskets")
        .select("*", posexplode_outer("tail").alias("place", "item"))
        .filter(col("place") + 1 < size("tail"))
        .select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("tail", col("place") + 2, size("tail")).alias("tail"),
            "baskets",
        )
    )
