"""Exact co-occurrence counts for frequent item pairs.

Pair generation is quadratic in basket size, so infrequent items are pruned first and the remaining
rows are handled in three ways:

* Small baskets are collected into arrays, and their pairs are counted within a single task.
* Each item is *exempt* from pair generation in up to ``min_baskets - 1`` of its large baskets,
  largest first. A pair that reaches the minimum support is still generated from the smallest
  basket it shares, and the skipped co-occurrences are added back by lookup.
* The remaining items in large baskets are paired across tasks with a tiled self-join.

A task keeps a count for every pair it generates, so partition counts scale with the pair count.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from salesvane.functions.numbers import null_to_zero
from salesvane.operators.joins import (
    KEY_LOADS_PER_TASK,
    find_hot_keys,
    salted_join,
    skew_safe_join,
    tiled_join,
)
from salesvane.session import get_rows_per_task
from salesvane.sources.staging import self_contained, stage

LARGE_BASKET_THRESHOLD = 256

_PAIR_COLUMNS = ["item", "other_item"]


@self_contained
def frequent_pairs(
    members: DataFrame, min_baskets: int, max_ordinary: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs ``item < other_item`` that co-occur in at least ``min_baskets`` baskets.

    ``members`` has the columns ``basket`` and ``item``, and may contain duplicates. The result
    includes the co-occurrence count (``together``), each item's basket count (``baskets`` and
    ``other_baskets``) and the total basket count (``all_baskets``).
    """
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, not {min_baskets}")
    members = stage(members.select("basket", "item").distinct())
    total_baskets = members.select("basket").distinct().count()
    item_counts_df = members.groupBy("item").agg(count("*").alias("baskets"))
    items_df = stage(item_counts_df.filter(col("baskets") >= min_baskets))
    members = stage(
        skew_safe_join(members, items_df, ["item"], "left_semi", spread_by=["basket"])
    )

    sizes_df = stage(members.groupBy("basket").count())
    is_large = col("count") > max_ordinary
    large_baskets_df = stage(sizes_df.filter(is_large))
    small_members_df = skew_safe_join(
        members, large_baskets_df, ["basket"], "left_anti", spread_by=["item"]
    )
    large_members_df = stage(
        skew_safe_join(members, large_baskets_df, ["basket"], spread_by=["item"])
    )
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("count"), "basket")
    )
    exempt_df = stage(
        large_members_df.withColumn("turn", size_rank).filter(col("turn") < min_baskets)
    )
    non_exempt_df = stage(
        large_members_df.drop("count").join(exempt_df, ["basket", "item"], "left_anti")
    )

    raw_pairs_df = _generate_basket_pairs(
        small_members_df, _estimate_pair_partitions(sizes_df.filter(~is_large))
    )
    if has_non_exempt := not non_exempt_df.isEmpty():
        right_df = non_exempt_df.withColumnRenamed("item", "other_item")
        num_partitions = _estimate_pair_partitions(
            non_exempt_df.groupBy("basket").count()
        )
        large_pairs_df = tiled_join(
            non_exempt_df, right_df, "basket", max_ordinary, num_partitions
        )
        raw_pairs_df = raw_pairs_df.unionByName(
            large_pairs_df.filter("item < other_item").drop("basket")
        )

    exempt_baskets_df = exempt_df.groupBy("item").agg(
        collect_list("basket").alias("exempt")
    )
    non_exempt_items_df = non_exempt_df.select(
        "item", lit(True).alias("has_rest")
    ).distinct()
    items_df = stage(
        items_df.join(exempt_baskets_df, "item", "left").join(
            non_exempt_items_df, "item", "left"
        )
    )
    other_items_df = items_df.toDF(*(f"other_{name}" for name in items_df.columns))
    hot_items = find_hot_keys(members, ["item"])["item"]
    both_exempt_count = null_to_zero(
        array_size(array_intersect("exempt", "other_exempt"))
    )
    pairs_df = (
        raw_pairs_df.groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("together"))
        .filter(col("together") >= min_baskets - large_baskets_df.count())
        .transform(salted_join, items_df, "item", "inner", hot_items, _PAIR_COLUMNS)
        .transform(
            salted_join, other_items_df, "other_item", "inner", hot_items, _PAIR_COLUMNS
        )
        .withColumn("together", col("together") + both_exempt_count)
    )
    if has_non_exempt:
        pairs_df = _add_one_sided_cooccurrences(pairs_df, non_exempt_df, min_baskets)
    return pairs_df.filter(col("together") >= min_baskets).select(
        *_PAIR_COLUMNS,
        "together",
        "baskets",
        "other_baskets",
        lit(total_baskets).cast("long").alias("all_baskets"),
    )


def _estimate_pair_partitions(sizes_df: DataFrame) -> int:
    """Return a partition count that bounds items and pairs per task, given each basket's ``count``.

    AQE sizes partitions by their input items and does not account for the pairs they generate.
    """
    spark = sizes_df.sparkSession
    size = col("count")
    item_and_pair_count = sizes_df.agg(
        null_to_zero(F.sum(size * (size + 1) / 2))
    ).first()[0]
    num_partitions = math.ceil(
        item_and_pair_count / (KEY_LOADS_PER_TASK * get_rows_per_task(spark))
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _generate_basket_pairs(members: DataFrame, num_partitions: int) -> DataFrame:
    # A window sorts each partition once. A grouped collect_list would sort and buffer it twice.
    return (
        members.repartition(num_partitions, "basket")
        .withColumn("items", collect_list("item").over(Window.partitionBy("basket")))
        .select("item", explode("items").alias("other_item"))
        .filter("item < other_item")
    )


def _add_one_sided_cooccurrences(
    pairs_df: DataFrame, non_exempt_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Add the co-occurrences from baskets in which exactly one item of the pair was exempt."""

    def build_lookup_keys(
        exempt_col: str, item_col: str, has_non_exempt_col: str
    ) -> Column:
        item = col(item_col).alias("held")
        keys = transform(
            exempt_col, lambda basket: struct(basket.alias("basket"), item)
        )
        return coalesce(when(col(has_non_exempt_col), keys), array())

    lookup_keys = concat(
        build_lookup_keys("exempt", "other_item", "other_has_rest"),
        build_lookup_keys("other_exempt", "item", "has_rest"),
    )
    candidates_df = pairs_df.withColumn("doubts", lookup_keys).drop(
        "exempt", "other_exempt"
    )
    candidates_df = stage(
        candidates_df.filter(col("together") + F.size("doubts") >= min_baskets)
    )
    match_counts_df = (
        candidates_df.select(*_PAIR_COLUMNS, inline("doubts"))
        .join(
            non_exempt_df.withColumnRenamed("item", "held"),
            ["basket", "held"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    total_count = col("together") + null_to_zero("count")
    return candidates_df.join(match_counts_df, _PAIR_COLUMNS, "left").withColumn(
        "together", total_count
    )
