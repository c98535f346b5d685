"""Period-over-period growth rates and revenue/growth quadrant classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from salesvane.functions.labels import classify_quadrant
from salesvane.functions.numbers import Number, growth, ratio, rounded_growth
from salesvane.operators.percentiles import add_percentile_thresholds

# Growth rates are rounded to this many decimal places before averaging, so their sum is exact.
GROWTH_PLACES = 8


def period_growth(
    df: DataFrame, keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Add ``previous_period``, ``previous_value`` and ``growth_rate`` for each key and period.

    The previous period is the key's most recent earlier row, even if there is a gap between them.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    lag_columns = {
        "previous_period": lag(period).over(window),
        "previous_value": lag(value).over(window),
    }
    return df.withColumns(lag_columns).withColumn(
        "growth_rate", growth(value, "previous_value")
    )


def growth_years(annual: DataFrame, key: str) -> DataFrame:
    """Compute the growth rate of ``annual_revenue`` per key and ``order_year``.

    Years with an undefined rate are dropped: a key's first year, and any year after zero revenue.
    """
    return (
        period_growth(annual, [key], "order_year", "annual_revenue")
        .filter(col("previous_value") != 0)
        .select(
            key,
            "order_year",
            "annual_revenue",
            rounded_growth("annual_revenue", "previous_value", GROWTH_PLACES).alias(
                "growth_rate"
            ),
        )
    )


def growth_summary(years: DataFrame, key: str) -> DataFrame:
    """Aggregate ``growth_years`` output into mean revenue and growth per key, with exact sums."""
    totals = years.groupBy(key).agg(
        count("*").alias("growth_years"),
        F.sum("annual_revenue").alias("revenue_sum"),
        F.sum("growth_rate").alias("growth_sum"),
    )
    return totals.withColumns(
        {
            "avg_revenue": ratio("revenue_sum", "growth_years"),
            "avg_growth_rate": ratio("growth_sum", "growth_years", GROWTH_PLACES),
        }
    )


def classify_growth_quadrants(
    summary: DataFrame,
    key: str,
    percentile: Number = 0.75,
    cut_years: DataFrame | None = None,
) -> DataFrame:
    """Add ``revenue_cut``, ``growth_cut`` and ``classification`` to a growth summary.

    A mean is classified as high if it is at or above ``percentile``. The thresholds are computed
    from the summary's means, or from the individual years in ``cut_years`` if provided.
    """
    if cut_years is None:
        revenue_col = "avg_revenue"
        growth_col = "avg_growth_rate"
        tiebreakers = [key]
    else:
        revenue_col = "annual_revenue"
        growth_col = "growth_rate"
        tiebreakers = [key, "order_year"]
    thresholds = {
        revenue_col: {"revenue_cut": percentile},
        growth_col: {"growth_cut": percentile},
    }
    return add_percentile_thresholds(
        summary, thresholds, tiebreakers, cut_years
    ).withColumn(
        "classification",
        classify_quadrant(
            high_revenue=col("avg_revenue") >= col("revenue_cut"),
            high_growth=col("avg_growth_rate") >= col("growth_cut"),
        ),
    )
