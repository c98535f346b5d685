"""Quantile buckets, row numbers and rank scores that are exact at any scale.

The ``add_window_*`` functions use plain windows and suit inherently small tables, such as one row
per territory. The others check the input size and distribute large inputs across tasks.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    ntile,
    rank,
)

from salesvane.functions.labels import quartile_label
from salesvane.functions.numbers import (
    ColumnOrName,
    as_column,
    exact,
    null_to_zero,
    integer_divide,
)
from salesvane.operators.ranges import RangeSorter, build_sort_key
from salesvane.sources.staging import stage

SCORE_TYPE = "decimal(5,2)"


def add_window_buckets(
    df: DataFrame,
    metrics: Mapping[str, ColumnOrName],
    num_buckets: int,
    tiebreak: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add quantile buckets for small groups. A metric may be a sort order, such as ``F.desc``."""
    window = Window.partitionBy(*by)
    return df.withColumns(
        {
            name: ntile(num_buckets)
            .over(window.orderBy(metric, *tiebreak))
            .cast("long")
            for name, metric in metrics.items()
        }
    )


def add_quantile_buckets(
    df: DataFrame,
    metrics: Mapping[str, ColumnOrName],
    num_buckets: int,
    tiebreak: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add a bucket from 1 to ``num_buckets`` for each metric, matching ``ntile`` exactly.

    Rows are split evenly in ascending order, with any remainder going to the earlier buckets.
    ``tiebreak`` must be unique within a group, since equal values can span two buckets.
    ``descending`` reverses the entire order for metrics of any type, which puts nulls last.

    A large table is never fully sorted or shuffled. Only the ``num_buckets - 1`` boundary rows
    that start a bucket are looked up, and every row is then compared against them.
    """
    if num_buckets < 1:
        raise ValueError(f"there must be at least one bucket, not {num_buckets}")
    sorter = RangeSorter(df, by)
    if sorter.fits_one_task:
        direction = desc if descending else asc
        sort_orders = {name: direction(metric) for name, metric in metrics.items()}
        return add_window_buckets(
            sorter.rows,
            sort_orders,
            num_buckets,
            [direction(key) for key in tiebreak],
            by,
        )

    def contains_bucket_start(first: Column, last: Column, total: Column) -> Column:
        bucket_size = integer_divide(total, num_buckets)
        remainder = total % num_buckets
        starts = (
            bucket_size * i + least(lit(i), remainder) for i in range(1, num_buckets)
        )
        if descending:
            first, last = total - 1 - last, total - 1 - first
        return reduce(
            operator.or_, (start.between(first, last) for start in starts), lit(False)
        )

    result_df = sorter.rows
    compare = operator.le if descending else operator.ge
    for name, metric in metrics.items():
        sort_key = build_sort_key([metric, *tiebreak])
        boundaries_df = sorter.pick([metric, *tiebreak], contains_bucket_start)
        boundary_keys = collect_list(sort_key).alias("_openers")
        if by:
            per_group_df = stage(
                boundaries_df.groupBy(build_sort_key(by).alias("_group")).agg(
                    boundary_keys
                )
            )
            result_df = result_df.withColumn("_group", build_sort_key(by)).join(
                per_group_df, "_group", "left"
            )
        else:
            result_df = result_df.withColumn(
                "_openers", boundaries_df.agg(boundary_keys).scalar()
            )
        increments = (
            null_to_zero(compare(sort_key, get("_openers", i)).cast("long"))
            for i in range(num_buckets - 1)
        )
        bucket = sum(increments, lit(1).cast("long"))
        result_df = result_df.withColumn(name, bucket).drop("_group", "_openers")
    return result_df


def add_quartile_labels(df: DataFrame, quartile_cols: Mapping[str, str]) -> DataFrame:
    """Add a display label for each quartile column."""
    return df.withColumns(
        {name: quartile_label(source) for name, source in quartile_cols.items()}
    )


def numbered(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    running: ColumnOrName | None = None,
) -> DataFrame:
    """Add the ascending, 1-based row number (``position``) and group size (``position_total``).

    If ``running`` is given, also add its inclusive cumulative sum (``running``) and its group
    total (``running_total``). Null amounts count as zero.
    """
    amounts = {"position": lit(1)}
    if running is not None:
        amounts["running"] = null_to_zero(as_column(running))
    return RangeSorter(df, by).running_totals(order_by, amounts)


def _percent_rank_score(rows_below: Column, row_count: Column) -> Column:
    denominator = greatest(row_count.cast("long") - 1, lit(1))
    basis_points = integer_divide(
        rows_below.cast("long") * 20_000 + denominator, denominator * 2
    )
    return (basis_points * exact(0.01)).cast(SCORE_TYPE)


def add_window_rank_scores(
    df: DataFrame, metrics: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add the same scores as ``add_percent_rank_scores`` to a table known to be small."""
    ranks = {
        name: rank().over(Window.orderBy(metric)) for name, metric in metrics.items()
    }
    ranked_df = df.withColumns(
        {**ranks, "_rows": count("*").over(Window.partitionBy())}
    )
    scores = {
        name: _percent_rank_score(col(name) - 1, col("_rows")) for name in metrics
    }
    return ranked_df.withColumns(scores).drop("_rows")


def add_percent_rank_scores(
    df: DataFrame, metrics: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add a score from 0 to 100 per metric: the percentage of other rows with a lower value.

    Ties share a score, nulls rank lowest and a single row scores 0. Scores have two decimal places.
    """
    sorter = RangeSorter(df)
    scores = {
        name: _percent_rank_score(col(name), lit(sorter.row_count)) for name in metrics
    }
    return sorter.rows_below(metrics).withColumns(scores)
