"""Cohort retention and repurchase interval analyses.

Orders are first aggregated to one row per customer and month or day. Each customer's window
partition is then bounded by the date range, even for an account that places a third of all orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    lag,
    lit,
    percentile,
    struct,
)

from salesvane.functions import labels
from salesvane.functions.dates import (
    calendar_day,
    calendar_year,
    calendar_days_between,
    month_start,
    calendar_months_between,
)
from salesvane.functions.numbers import sum_money, ratio
from salesvane.plans.relations import filter_known_customers
from salesvane.sources.tables import SalesTables


def compute_cohort_lifetime_value(tables: SalesTables) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-order month and cohort age."""
    monthly_spend = tables.sales_orders.groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    ).agg(F.sum("total_due").alias("spent"))
    cohort_activity = (
        filter_known_customers(monthly_spend, tables)
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias("age_months"),
        )
        .agg(count("*").alias("active_customers"), sum_money("spent").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age_months")
    cohort_totals = cohort_activity.withColumns(
        {
            "cohort_size": first("active_customers").over(cohort_window),
            "revenue_to_date": F.sum("revenue").over(cohort_window),
        }
    )
    return cohort_totals.select(
        "cohort_month",
        "age_months",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "revenue",
        ratio("revenue_to_date", "cohort_size").alias("lifetime_value"),
    )


def compute_repurchase_intervals(
    tables: SalesTables, lapse_months: int = labels.LAPSE_MONTHS
) -> DataFrame:
    """Summarize the days between each customer's consecutive orders, by customer type and year."""
    daily_orders = tables.sales_orders.groupBy(
        "customer_id", calendar_day("order_date").alias("day")
    ).agg(count("*").alias("orders"))
    order_days = daily_orders.join(tables.customers, "customer_id").withColumn(
        "day_before", lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )

    def build_interval_struct(
        days: Column, frequency: Column, is_lapsed: Column
    ) -> Column:
        return struct(
            days.alias("days"), frequency.alias("times"), is_lapsed.alias("lapsed")
        )

    # The interval for a day's first order is measured from the customer's previous order date.
    # Each additional order that day counts as a 0-day interval.
    previous_order_interval = build_interval_struct(
        calendar_days_between("day_before", "day"),
        isnotnull("day_before").cast("long"),
        calendar_months_between("day_before", "day") > lapse_months,
    )
    same_day_intervals = build_interval_struct(
        lit(0).cast("long"), col("orders") - 1, lit(False)
    )
    histogram = (
        order_days.select(
            labels.customer_type().alias("customer_type"),
            calendar_year("day").alias("order_year"),
            inline(array(previous_order_interval, same_day_intervals)),
        )
        .filter(col("times") > 0)
        .groupBy("customer_type", "order_year", "days")
        .agg(F.sum("times").alias("times"), count_if("lapsed").alias("lapses"))
    )
    # Distinct intervals are bounded by the days in the history, so Spark's exact percentile scales.
    return histogram.groupBy("customer_type", "order_year").agg(
        F.sum("times").alias("interval_count"),
        ratio(F.sum(col("days") * col("times")), F.sum("times")).alias("mean_days"),
        percentile("days", 0.5, col("times")).alias("median_days"),
        percentile("days", 0.75, col("times")).alias("p75_days"),
        F.sum("lapses").alias("returns_after_lapse"),
    )
