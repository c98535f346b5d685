"""Monthly revenue forecast per territory: company-wide expected orders times a territory level.

A single territory is too noisy to estimate seasonality, as one large order can double a month. So
trend and seasonality are fitted once on the pooled order counts of all territories, and only the
level (revenue per expected company order) is fitted per territory. Both use the full history, with
exponentially decaying weights.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from salesvane.functions.dates import before, calendar_months_between, shift_months
from salesvane.functions.numbers import cast_money, null_to_zero
from salesvane.models.store import ModelRun, publish_run
from salesvane.plans.relations import filter_known_territories
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

# Decay half-lives in months, for the company trend and seasonality and for the territory level.
CALENDAR_HALF_LIFE = 24
LEVEL_HALF_LIFE = 9


def fit_territory_forecast(
    tables: SalesTables, first_month: date, output: str, months: int = 12
) -> ModelRun:
    """Forecast ``months`` months from ``first_month``, using only the orders before it.

    The quality metrics compare the error with a seasonal naive baseline (same month last year).
    """
    if first_month.day != 1 or not 1 <= months <= 12:
        raise ValueError(
            "a forecast starts on the first of a month and covers 1 to 12 months"
        )
    # Months are indexed relative to the first forecast month, so training months are negative.
    month = col("month")
    monthly = stage(
        filter_known_territories(tables.sales_orders, tables)
        .filter(before("order_date", shift_months(first_month, months)))
        .withColumn(
            "month", calendar_months_between(first_month, "order_date").cast("int")
        )
        .groupBy("territory_id", "month")
        .agg(count("*").alias("orders"), F.sum("total_due").alias("revenue"))
    )
    history = monthly.filter(month < 0)
    company_orders = dict(history.groupBy("month").agg(F.sum("orders")).collect())
    min_month = min([-12, *company_orders])
    expected_orders = _forecast_order_counts(
        company_orders, np.arange(min_month, months)
    )

    window = Window.partitionBy("territory_id")
    start_month = col("opened")
    revenue = col("revenue").cast("double")
    expected = col("expected")
    weight = col("weight")
    series = (
        history.groupBy("territory_id")
        .agg(F.min(month).alias("opened"))
        .withColumn(
            "month", explode(sequence(least(start_month, lit(-12)), lit(months - 1)))
        )
        .join(monthly, ["territory_id", "month"], "left")
        .withColumn("revenue", cast_money(null_to_zero("revenue")))
        .withColumn("expected", get(lit(expected_orders), month - min_month))
        .withColumn(
            "weight",
            when(month.between(start_month, -1), F.pow(2, month / LEVEL_HALF_LIFE)),
        )
        .withColumn("level", try_divide(revenue, expected))
        .withColumn("weight_so_far", F.sum(weight).over(window.orderBy("level")))
    )
    # The level averages the weighted mean (unbiased) and the weighted median (robust to outliers).
    mean = try_divide(
        *(F.sum(weight * column).over(window) for column in (revenue, expected))
    )
    is_upper_half = col("weight_so_far") >= F.sum(weight).over(window) / 2
    series = series.withColumn("upper_level", when(is_upper_half, col("level")))
    median = F.min("upper_level").over(window)
    forecast = greatest((mean + median) / 2 * expected, lit(0.0))
    predictions = series.select(
        "territory_id",
        add_months(lit(first_month), month).alias("order_month"),
        col("revenue").alias("actual_revenue"),
        lag("revenue", 12).over(window.orderBy(month)).alias("revenue_year_before"),
        forecast.alias("forecast_revenue"),
    ).filter(col("order_month") >= lit(first_month))
    return publish_run(output, predictions, _compute_quality_metrics)


def _forecast_order_counts(
    order_counts: Mapping[int, int], months: np.ndarray
) -> list[float]:
    """Forecast company-wide orders for ``months`` as a linear trend times a seasonal factor.

    The slope compares only the same calendar month across years, so a partial year cannot bias it.
    """
    past_months = np.arange(min(order_counts, default=-1), 0)
    counts = np.array([order_counts.get(month, 0) for month in past_months])
    weights = 2.0 ** (past_months / CALENDAR_HALF_LIFE)
    observed_seasons, season_idx = np.unique(past_months % 12, return_inverse=True)

    def seasonal_means(values: np.ndarray) -> np.ndarray:
        return np.bincount(season_idx, weights * values) / np.bincount(
            season_idx, weights
        )

    offsets = past_months - seasonal_means(past_months)[season_idx]
    slope = (
        weights @ (offsets * counts) / (weights @ offsets**2)
        if len(past_months) > 12
        else 0
    )
    intercept = seasonal_means(counts - slope * past_months).mean()

    def predict_trend(t: np.ndarray) -> np.ndarray:
        return np.maximum(
            intercept + slope * t, np.average(counts, weights=weights) / 10 + 1e-9
        )

    factors = np.ones(12)
    factors[observed_seasons] = seasonal_means(counts) / seasonal_means(
        predict_trend(past_months)
    )
    return (predict_trend(months) * factors[months % 12]).tolist()


def _compute_quality_metrics(predictions: DataFrame) -> DataFrame:
    actual = col("actual_revenue").cast("double")
    return predictions.agg(
        count("*").alias("rows"),
        F.sum(actual).alias("actual_revenue"),
        F.sum(F.abs(col("forecast_revenue") - actual)).alias("absolute_error"),
        F.sum(F.abs(col("revenue_year_before") - actual)).alias(
            "year_before_absolute_error"
        ),
    )
