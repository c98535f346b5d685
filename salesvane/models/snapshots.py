"""Point-in-time customer features, with labels from the twelve months that follow.

The customer models train on the snapshot taken a year before the holdout, whose label window ends
as the holdout begins, and predict from the snapshot at the holdout start. This prevents holdout
orders from leaking into the models.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from salesvane.functions.dates import before, calendar_days_between, shift_months
from salesvane.functions.numbers import cast_money, null_to_zero
from salesvane.sources.tables import SalesTables

HORIZON_MONTHS = 12

# Added to the denominator of a customer's order rate, so that two orders in one week are not
# extrapolated to a hundred a year.
_ORDER_RATE_SMOOTHING_DAYS = 90

FEATURES = [
    "is_business",
    "log_orders",
    "log_orders_last_year",
    "log_orders_last_quarter",
    "log_order_value",
    "log_tenure_days",
    "log_idle_days",
    "idle_years",
    "log_missed_orders",
]


def get_training_day(holdout_start: date) -> date:
    """Return the latest snapshot day whose labels are fully observed before the holdout starts."""
    return shift_months(holdout_start, -HORIZON_MONTHS)


def is_within_horizon(date_col: str, day: date) -> Column:
    """Return whether ``date_col`` falls in the twelve months starting on ``day``."""
    return ~before(date_col, day) & before(date_col, shift_months(day, HORIZON_MONTHS))


def filter_snapshot_day(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the rows for one snapshot day."""
    return snapshots.filter(col("day") == lit(day))


def build_customer_snapshots(tables: SalesTables, days: Sequence[date]) -> DataFrame:
    """Build one row per ``day`` and customer with a prior order, in a single scan of the orders.

    The ``FEATURES`` and ``prior_`` columns use only orders before the snapshot day. The ``next_``
    columns are the labels.
    """

    def build_snapshot(day: date) -> Column:
        is_past = before("order_date", day)
        in_horizon = is_within_horizon("order_date", day)
        age_days = when(is_past, calendar_days_between("order_date", lit(day)))

        def count_recent_orders(months: int) -> Column:
            return count_if(is_past & ~before("order_date", shift_months(day, -months)))

        def sum_revenue(condition: Column) -> Column:
            return cast_money(null_to_zero(F.sum(when(condition, col("total_due")))))

        return struct(
            lit(day).alias("day"),
            count_if(is_past).alias("prior_orders"),
            sum_revenue(is_past).alias("prior_revenue"),
            count_recent_orders(12).alias("orders_last_year"),
            count_recent_orders(3).alias("orders_last_quarter"),
            F.min(age_days).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            count_if(in_horizon).alias("next_orders"),
            sum_revenue(in_horizon).alias("next_revenue"),
        )

    order_count, recency, tenure = map(
        col, ["prior_orders", "idle_days", "tenure_days"]
    )
    orders_per_day = (order_count - 1) / (tenure - recency + _ORDER_RATE_SMOOTHING_DAYS)
    avg_order_value = greatest(
        col("prior_revenue").cast("double") / order_count, lit(0.0)
    )
    return (
        tables.sales_orders.groupBy("customer_id")
        .agg(array(*map(build_snapshot, days)).alias("snapshots"))
        .join(tables.customers, "customer_id")
        .select("customer_id", "store_id", inline("snapshots"))
        .filter(order_count > 0)
        .select(
            "customer_id",
            "day",
            "prior_orders",
            "prior_revenue",
            avg_order_value.alias("prior_order_value"),
            "next_orders",
            "next_revenue",
            isnotnull("store_id").cast("double").alias("is_business"),
            log1p(order_count).alias("log_orders"),
            log1p("orders_last_year").alias("log_orders_last_year"),
            log1p("orders_last_quarter").alias("log_orders_last_quarter"),
            log1p(avg_order_value).alias("log_order_value"),
            log1p(tenure).alias("log_tenure_days"),
            log1p(recency).alias("log_idle_days"),
            (recency / 365).alias("idle_years"),
            log1p(recency * orders_per_day).alias("log_missed_orders"),
        )
    )
