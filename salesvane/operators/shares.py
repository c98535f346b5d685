"""Weighted scores, shares of a total and proportional budget allocation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from salesvane.functions.numbers import Number, exact, ratio
from salesvane.operators.joins import add_scalar_columns
from salesvane.operators.ranking import SCORE_TYPE, numbered
from salesvane.sources.staging import stage


def add_composite_score(df: DataFrame, weights: Mapping[str, Number]) -> DataFrame:
    """Add ``composite_score``: the exact weighted sum of the score columns, to two decimals."""
    weighted_scores = (
        col(score_col) * exact(weight) for score_col, weight in weights.items()
    )
    return df.withColumn(
        "composite_score", sum(weighted_scores, lit(exact(0))).cast(SCORE_TYPE)
    )


def add_share_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the ``value_col`` total, or null if the total is zero."""
    staged_df = stage(df)
    total_df = staged_df.agg(F.sum(value_col).alias("_total"))
    return (
        add_scalar_columns(staged_df, total_df)
        .withColumn(output_col, ratio(value_col, "_total"))
        .drop("_total")
    )


def allocate_capped_budget(
    df: DataFrame, key_col: str, value_col: str, budget: Number, cap: Number
) -> DataFrame:
    """Add an ``allocation`` of the full budget in proportion to a positive ``value_col``.

    Each row is capped at ``cap`` times an equal share, and the excess is redistributed to the
    uncapped rows. Iterative redistribution would need an unknown number of passes. Instead,
    assuming that exactly the top ``k`` rows are capped determines the rate that spends the
    remaining budget on the remaining rows. An incorrect ``k`` overestimates spend and so
    underestimates the rate. The true rate is the maximum over all ``k``, found with a single sort.
    """
    if cap < 1:
        raise ValueError(
            f"a cap of {cap} times the equal share cannot spend the budget"
        )
    staged_df = stage(df)
    ranked_df = numbered(staged_df, [-col(value_col), key_col], running=value_col)
    max_allocation = lit(float(budget) * float(cap)) / col("position_total")
    remaining_budget = float(budget) - (col("position") - 1) * max_allocation
    uncapped_value = col("running_total") - col("running") + col(value_col)
    rate_and_limit_df = ranked_df.agg(
        F.max(remaining_budget / uncapped_value).alias("_rate"),
        F.max(max_allocation).alias("_limit"),
    )
    return add_scalar_columns(staged_df, rate_and_limit_df).select(
        *staged_df.columns,
        least("_limit", col("_rate") * col(value_col)).alias("allocation"),
    )
