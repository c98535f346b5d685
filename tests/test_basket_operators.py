"""Test skew-safe joins, frequent pairs and itemsets, connected components and set similarity against brute force."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id

from salesvane.operators import joins
from salesvane.operators.components import connected_components
from salesvane.operators.itemsets import frequent_itemsets
from salesvane.operators.joins import (
    find_hot_keys,
    salted_join,
    skew_safe_join,
    tiled_join,
)
from salesvane.operators.pairs import frequent_pairs
from salesvane.operators.similarity import similar_sets
from salesvane.session import ROWS_PER_TASK_CONF_KEY
from salesvane.sources.staging import stage
from tests.support import assert_same_rows, get_physical_plan, rows

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def make_two_column_df(spark, pairs: list[tuple], first_col: str, second_col: str):
    return spark.createDataFrame(
        pa.table(dict(zip((first_col, second_col), map(list, zip(*pairs)))))
    )


def make_group_items_df(spark, groups: list, group_col: str):
    records = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    return make_two_column_df(spark, records, group_col, "item")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    keys = [1, 1, 2**40, 2**40, 3, 9, 9, None]
    fact_df = make_two_column_df(
        spark, list(zip(keys * 9, itertools.count())), "key", "n"
    )
    dim_df = make_two_column_df(
        spark, [(1, "a"), (2**40, "b"), (2**40, "c"), (3, "d")], "key", "name"
    )
    result_df = salted_join(fact_df, dim_df, "key", how, {1: 4, 2**40: 3, 9: 5}, ["n"])
    assert_same_rows(rows(result_df), rows(fact_df.join(dim_df, "key", how)))


@pytest.mark.parametrize(
    "spread_by", [["id"], ["key"]], ids=["distinct rows", "exact copies"]
)
def test_hot_key_is_detected_and_salted_across_partitions(spark, settings, spread_by):
    fact_df = spark.range(0, 90_000, 1, 60).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )
    dim_df = spark.range(90_000).toDF("key")
    with settings({**NO_BROADCAST_NO_AQE_CONF, ROWS_PER_TASK_CONF_KEY: 1_000}):
        hot_keys = find_hot_keys(fact_df, ["id", "key"])
        joined_df = salted_join(
            fact_df, dim_df, "key", "inner", hot_keys["key"], spread_by
        )
        partition_sizes = rows(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    assert hot_keys["id"] == {} and list(hot_keys["key"]) == [7]
    assert max(size for _, size in partition_sizes) < 90_000 / 5


def test_skew_safe_join_automatically_salts_hot_key_of_any_type(spark, settings):
    name_expr = "if(id % 3 = 0, 'hot', string(id)) AS name"
    fact_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "id AS _lane", name_expr, "array(1) AS part"
    )
    dim_df = fact_df.groupBy("name", "part").count()
    with settings({**NO_BROADCAST_NO_AQE_CONF, ROWS_PER_TASK_CONF_KEY: 1_000}):
        joined_df = skew_safe_join(
            fact_df, dim_df, ["name", "part"], spread_by=["_lane"]
        )
        partition_sizes = dict(
            rows(joined_df.groupBy(spark_partition_id().alias("task")).count())
        )
    assert joined_df.columns == ["name", "part", "_lane", "count"]
    assert (
        sum(partition_sizes.values()) == 90_000
        and max(partition_sizes.values()) < 90_000 / 5
    )


def test_similar_sets_salts_item_shared_by_all_sets(spark, settings, monkeypatch):
    def join_spy(fact_df, dim_df, keys, *args):
        joined_df = original_join(fact_df, dim_df, keys, *args)
        if keys == ["item"]:
            item_partitions_df = joined_df.select(
                "item", spark_partition_id().alias("task")
            )
            hot_rows_per_task.update(
                task for item, task in rows(item_partitions_df) if item == -1
            )
        return joined_df

    original_join = joins._join_in_lanes
    hot_rows_per_task = Counter()
    monkeypatch.setattr(joins, "_join_in_lanes", join_spy)
    with settings({**NO_BROADCAST_NO_AQE_CONF, ROWS_PER_TASK_CONF_KEY: 100}):
        result_df = similar_sets(
            make_group_items_df(spark, [[-1, n, n + 999] for n in range(900)], "owner"),
            0.5,
        )
        assert result_df.isEmpty()
    assert (
        hot_rows_per_task.total() == 900 and max(hot_rows_per_task.values()) < 900 / 3
    )


def test_tiled_join_matches_regular_join(spark):
    rng = random.Random(2)
    left_df, right_df = (
        make_two_column_df(
            spark, [(rng.choice(keys), n % 50) for n in range(90)], "key", value_col
        )
        for value_col, keys in (("a", [1, 1, 1, 2, 3, None]), ("b", [1, 1, 2, 4, None]))
    )
    result_df = tiled_join(left_df, right_df, "key", block_rows=8)
    assert_same_rows(rows(result_df), rows(left_df.join(right_df, "key")))


@pytest.mark.parametrize(
    ("min_baskets", "max_ordinary"), [(3, 256), (3, 25), (3, 5), (1, 5)]
)
def test_frequent_pairs(spark, min_baskets, max_ordinary):
    rng = random.Random(3)
    baskets = [rng.choices(range(40), k=rng.randint(1, 12)) for _ in range(60)]
    baskets += [range(45), range(10, 50)]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        p for b in baskets for p in itertools.combinations(sorted(set(b)), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    result_df = frequent_pairs(
        make_group_items_df(spark, baskets, "basket"), min_baskets, max_ordinary
    )
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize(
    "max_ordinary", [256, 5], ids=["ordinary baskets", "wide baskets"]
)
def test_partition_count_scales_with_pair_count(
    spark, settings, monkeypatch, max_ordinary
):
    def stage_spy(df):
        repartition_pattern = (
            r"hashpartitioning\(basket#[^)]*, (\d+)\), REPARTITION_BY_NUM"
        )
        partition_counts.extend(
            map(int, re.findall(repartition_pattern, get_physical_plan(df)))
        )
        return stage(df)

    partition_counts = []
    num_cores = spark.sparkContext.defaultParallelism
    for module in ("operators.pairs", "sources.staging"):
        monkeypatch.setattr(f"salesvane.{module}.stage", stage_spy)
    # Size each task to hold exactly one basket: 9 items plus their 36 pairs.
    with settings({ROWS_PER_TASK_CONF_KEY: 45 // joins.KEY_LOADS_PER_TASK}):
        for num_baskets in (num_cores + 10, num_cores + 20):
            result_df = frequent_pairs(
                make_group_items_df(spark, [range(9)] * num_baskets, "basket"),
                1,
                max_ordinary,
            )
            assert rows(result_df, "together") == [(num_baskets,)] * 36
            assert max(partition_counts, default=0) == num_baskets


def test_frequent_pairs_handles_nulls_duplicates_and_empty_input(spark):
    # Rows with a null basket ID form a single basket. A null item is never paired, but its basket is counted.
    records = [
        (1, 7),
        (1, 8),
        (1, 8),
        (1, None),
        (None, 7),
        (None, 8),
        (2, None),
        (3, 7),
    ]
    baskets_df = make_two_column_df(spark, records, "basket", "item")
    assert rows(frequent_pairs(baskets_df, 2)) == [(7, 8, 2, 3, 2, 4)]
    assert frequent_pairs(baskets_df.limit(0), 2).isEmpty()


def test_full_catalogue_basket_is_counted_without_pair_explosion(spark):
    # Generating all pairs of this basket's 200,000 items would produce 20 billion rows.
    items_df = spark.range(200_000).select(col("id").alias("item"))
    full_basket_df = items_df.select(lit(-1).cast("long").alias("basket"), "item")
    two_item_baskets_df = items_df.select(shiftright("item", 1).alias("basket"), "item")
    result_df = frequent_pairs(full_basket_df.union(two_item_baskets_df), min_baskets=2)
    assert rows(result_df.groupBy("together").count()) == [(2, 100_000)]


def test_many_large_baskets_are_counted_without_pair_explosion(spark):
    # Twenty disjoint baskets of 100,000 frequent items each contain 100 billion pairs in total.
    items_df = spark.range(2_000_000).toDF("item")
    large_baskets_df = items_df.selectExpr("-1 - item DIV 100000 AS basket", "item")
    two_item_baskets_df = items_df.selectExpr("item DIV 2 AS basket", "item")
    result_df = frequent_pairs(
        large_baskets_df.union(two_item_baskets_df), min_baskets=2
    )
    assert rows(result_df.groupBy("together").count()) == [(2, 1_000_000)]


@pytest.mark.parametrize("edges_per_task", [1_000_000, 10])
def test_connected_components(spark, settings, edges_per_task):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 2**40), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [*itertools.pairwise(chain), *itertools.pairwise([*ring, ring[0]])]
    edges += [(star[0], node) for node in star] + edges[:5] + [(7, 7)]
    rng.shuffle(edges)
    partition_conf = {
        ROWS_PER_TASK_CONF_KEY: edges_per_task,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(partition_conf):
        actual = rows(
            connected_components(make_two_column_df(spark, edges, "a", "b"), "a", "b")
        )
    assert_same_rows(
        actual,
        [(n, min(component)) for component in (chain, star, ring) for n in component],
    )


@pytest.mark.parametrize(
    "large", [{}, {**NO_BROADCAST_NO_AQE_CONF, ROWS_PER_TASK_CONF_KEY: 10}], ids=bool
)
def test_frequent_itemsets(spark, settings, large):
    rng = random.Random(5)
    items = [2, 3, 5, 10, 11, 100, -4, 2**40]
    baskets = [rng.sample(items, rng.randint(1, 5)) for _ in range(200)]
    baskets += [[77, 2], []]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in itertools.combinations(sorted(basket), size)
    )
    with settings(large):
        result_df = frequent_itemsets(
            spark.createDataFrame(pa.table({"items": baskets})), 5
        )
    assert sorted((tuple(s), n) for s, n in rows(result_df)) == sorted(
        (subset, n) for subset, n in support_counts.items() if n >= 5
    )


def test_frequent_itemsets_with_many_distinct_items(spark):
    baskets_df = spark.range(30_000).selectExpr(
        "array(id DIV 2, -1 - id DIV 2) AS items"
    )
    size_counts_df = frequent_itemsets(baskets_df, 2).groupBy(F.size("itemset")).count()
    assert sorted(rows(size_counts_df)) == [(1, 30_000), (2, 15_000)]


@pytest.mark.parametrize(("threshold", "chunk_items"), [(0.5, 4096), (0.3, 5)])
def test_similar_sets(spark, threshold, chunk_items):
    rng = random.Random(6)
    item_pools = [rng.sample(range(1, 900), size) for size in (6, 9, 12, 20, 45, 400)]
    sets = [
        [0, *rng.choices(pool, k=len(pool) + 2)]
        for pool in item_pools
        for _ in range(9)
    ]
    sets += [sets[20]] * 4 + [
        sets[21],
        [1, 2],
        [1, 2],
        range(1000, 1004),
        range(1000, 1008),
    ]
    expected = []
    for (i, a), (j, b) in itertools.combinations(enumerate(map(set, sets)), 2):
        jaccard = Fraction(len(a & b), len(a | b))
        if min(len(a), len(b)) >= 4 and jaccard >= Fraction(str(threshold)):
            expected.append((i, j, len(a & b), float(jaccard)))
    result_df = similar_sets(
        make_group_items_df(spark, sets, "owner"), threshold, 4, chunk_items
    )
    assert_same_rows(rows(result_df), expected)
