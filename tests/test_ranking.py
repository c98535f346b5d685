"""Check distributed ranking against Spark's built-in window functions and NumPy percentiles."""

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    ntile,
    rank,
    row_number,
    spark_partition_id,
)

from salesvane.operators.percentiles import exact_percentiles
from salesvane.operators.ranges import RangeSorter
from salesvane.operators.ranking import (
    numbered,
    add_percent_rank_scores,
    add_quantile_buckets,
    add_window_buckets,
    add_window_rank_scores,
)
from salesvane.operators.rendering import format_currency, render_report
from salesvane.operators.shares import allocate_capped_budget
from salesvane.session import ROWS_PER_TASK_CONF_KEY
from tests.support import assert_same_rows, rows

with_any_task_size = pytest.mark.usefixtures("any_task_size")


def values(spark, numbers: list):
    ids = pa.array(range(len(numbers)), "int64")
    return spark.createDataFrame(pa.table({"id": ids, "x": pa.array(numbers, "int64")}))


@pytest.fixture(scope="module")
def tied(spark):
    """Return skewed data: half the rows tie on ``x``, a third share a ``team``; both have nulls."""
    rng, ids = random.Random(1), range(301)
    columns = {
        "id": list(ids),
        "team": [
            rng.choice(["a", "a", "é", "B", "", None]) if n else "alone" for n in ids
        ],
        "x": [rng.choice([5, 5, 5, None, rng.randint(-9, 30), 2**60 + n]) for n in ids],
        "y": [rng.choice([0.1, -0.0, 0.0, rng.gauss(0, 1e-9)]) for _ in ids],
        "amount": [Decimal(rng.randint(-500, 500)) / 100 for _ in ids],
        "times": [rng.randint(1, 9) for _ in ids],
    }
    return spark.createDataFrame(pa.table(columns))


@with_any_task_size
@pytest.mark.parametrize(("n", "by"), [(3, []), (4, ["team"]), (1, [])])
def test_quantile_buckets_match_ntile(tied, n, by):
    metrics = {"by_x": "x", "by_y": -col("y")}
    assert_same_rows(
        rows(add_quantile_buckets(tied, metrics, n, ["id"], by)),
        rows(add_window_buckets(tied, metrics, n, ["id"], by)),
    )


@with_any_task_size
def test_descending_buckets_support_strings_and_sort_nulls_last(tied):
    descending_window = Window.orderBy(desc_nulls_last("team"), desc("id"))
    assert_same_rows(
        rows(
            add_quantile_buckets(tied, {"bucket": "team"}, 4, ["id"], descending=True)
        ),
        rows(tied.withColumn("bucket", ntile(4).over(descending_window))),
    )


@with_any_task_size
@pytest.mark.parametrize(
    ("numbers", "n", "buckets"),
    [
        ([7] * 10, 4, [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]),
        ([3, None, 1], 2, [2, 1, 1]),
        (list(range(9)), 12, list(range(1, 10))),
        ([], 3, []),
    ],
)
def test_remainder_rows_are_assigned_to_first_buckets(spark, numbers, n, buckets):
    result_df = add_quantile_buckets(values(spark, numbers), {"bucket": "x"}, n, ["id"])
    assert [bucket for _, bucket in sorted(rows(result_df, "id", "bucket"))] == buckets


@with_any_task_size
@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_running_sums_match_window_functions(tied, by):
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("x", "id")
    expected_df = tied.select(
        "*",
        row_number().over(ordered_window),
        count("*").over(group_window),
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(group_window),
    )
    assert_same_rows(
        rows(numbered(tied, ["x", "id"], by, running="amount")), rows(expected_df)
    )


@with_any_task_size
def test_rank_scores_match_window_functions(tied):
    metrics = {"x_score": "x", "y_score": "y", "team_score": "team"}
    expected = rows(add_window_rank_scores(tied, metrics))
    assert_same_rows(rows(add_percent_rank_scores(tied, metrics)), expected)


@with_any_task_size
def test_rows_below_matches_zero_based_rank_per_group(tied):
    expected_df = tied.withColumn(
        "below", rank().over(Window.partitionBy("team").orderBy("x")) - 1
    )
    assert_same_rows(
        rows(RangeSorter(tied, ["team"]).rows_below({"below": "x"})), rows(expected_df)
    )


@pytest.mark.parametrize(
    ("numbers", "scores"),
    [
        ([None, 10, 10, 20, 30], ["0", "25", "25", "75", "100"]),
        ([4], ["0"]),
        ([1, 2, 3, 4], ["0", "33.33", "66.67", "100"]),
        ([0] + [1] * 32, ["0"] + ["3.13"] * 32),
    ],
)
def test_rank_scores_match_known_values(spark, numbers, scores):
    result_df = add_percent_rank_scores(values(spark, numbers), {"score": "x"})
    assert [score for _, score in sorted(rows(result_df, "id", "score"))] == list(
        map(Decimal, scores)
    )


@with_any_task_size
@pytest.mark.parametrize(("metric", "weight"), [("x", None), ("amount", "times")])
def test_percentiles_match_numpy(tied, metric, weight):
    quantiles = {"lowest": 0, "p10": 0.1, "median": 0.5, "p75": 0.75, "highest": 1}
    samples = {}
    for team, value, frequency in rows(
        tied.filter(isnotnull(metric)), "team", metric, "times"
    ):
        samples.setdefault(team, []).extend(
            [float(value)] * (frequency if weight else 1)
        )
    expected = [
        (t, *np.quantile(s, list(quantiles.values())).tolist())
        for t, s in samples.items()
    ]
    result_df = exact_percentiles(tied, metric, quantiles, ["id"], ["team"], weight)
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize(
    ("numbers", "quartiles"),
    [([10, 20, 30, 40, None], (17.5, 32.5)), ([8], (8, 8)), ([None], (None, None))],
)
def test_percentiles_match_known_values(spark, numbers, quartiles):
    result_df = exact_percentiles(
        values(spark, numbers), "x", {"p25": 0.25, "p75": 0.75}
    )
    assert rows(result_df) == [quartiles]


@with_any_task_size
def test_capped_allocation_matches_iterative_redistribution(spark):
    weights = [3**k for k in range(12)] + [1] * 30
    allocations = np.zeros(len(weights))
    cap = 1000 * 2 / len(weights)
    while (remaining := 1000 - allocations.sum()) > 1e-10:
        uncapped_weights = np.where(allocations < cap, weights, 0)
        allocations = np.minimum(
            cap, allocations + remaining * uncapped_weights / uncapped_weights.sum()
        )
    result_df = allocate_capped_budget(
        values(spark, weights), "id", "x", budget=1000, cap=2
    )
    assert_same_rows(
        rows(result_df, "id", "allocation"), list(enumerate(allocations.tolist()))
    )


@pytest.mark.parametrize(
    "ranked",
    [
        lambda df: numbered(df, ["x", "id"], by=["team"]),
        lambda df: add_percent_rank_scores(df, {"position": "x"}),
    ],
    ids=["numbered", "rank scores"],
)
def test_skewed_key_is_spread_across_partitions(spark, settings, ranked):
    skewed_df = spark.range(20_000).withColumns({"team": lit(1), "x": lit(5)})
    small_partition_conf = {
        ROWS_PER_TASK_CONF_KEY: 200,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(small_partition_conf):
        ranked_df = ranked(skewed_df).withColumn("task", spark_partition_id())
        partition_sizes = rows(ranked_df.groupBy("task").agg(count("position")))
    assert max(size for _, size in partition_sizes) < 20_000 / 3


def test_report_is_sorted_numerically_not_lexicographically(spark):
    report = render_report(values(spark, [100, 9, 20]), ["x"], x=format_currency("x"))
    assert rows(report) == [("$9.00",), ("$20.00",), ("$100.00",)]
