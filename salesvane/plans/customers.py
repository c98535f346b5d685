"""Customer value metrics and scoring.

An *account* is one customer in one territory, identified by the territory's label. Territory is
an attribute of the order, so a customer who orders in two territories has two accounts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from salesvane.functions import labels
from salesvane.functions.dates import calendar_year, calendar_days_between
from salesvane.functions.numbers import Number, sum_money, ratio, rounded_ratio
from salesvane.operators.growth import (
    classify_growth_quadrants,
    growth_summary,
    growth_years,
)
from salesvane.operators.ranking import add_percent_rank_scores
from salesvane.operators.shares import add_composite_score
from salesvane.plans.relations import filter_known_customers, with_territory
from salesvane.sources.tables import SalesTables

ACCOUNT_KEYS = ["customer_id", "territory"]

# Default weights for the customer scorecard.
CUSTOMER_WEIGHTS = {
    "revenue_score": 0.5,
    "frequency_score": 0.3,
    "order_value_score": 0.2,
}


def order_metric_aggs() -> list[Column]:
    """Return aggregates for order count, total revenue, and first and last order dates."""
    return [
        count("*").alias("order_count"),
        sum_money("total_due").alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def avg_order_value_for_ranking() -> Column:
    """Return the mean order value for ranking, rounded to the money type's four decimal places."""
    return rounded_ratio("total_revenue", "order_count", 4)


def aggregate_by_account(tables: SalesTables, *aggregates: Column) -> DataFrame:
    """Aggregate orders by account and add the customer's ``store_id``."""
    orders = with_territory(tables.sales_orders, tables)
    return (
        orders.groupBy(*ACCOUNT_KEYS)
        .agg(*aggregates)
        .join(tables.customers, "customer_id")
    )


def account_metrics(tables: SalesTables) -> DataFrame:
    """Compute type, order count, revenue, mean order value, dates and lifespan per account."""
    return aggregate_by_account(tables, *order_metric_aggs()).withColumns(
        {
            "customer_type": labels.customer_type(),
            "avg_order_value": ratio("total_revenue", "order_count"),
            "lifespan_days": calendar_days_between(
                "first_order_date", "last_order_date"
            ),
        }
    )


def compute_customer_totals(tables: SalesTables) -> DataFrame:
    """Compute order metrics per customer over all orders, including those with no territory."""
    return filter_known_customers(
        tables.sales_orders.groupBy("customer_id").agg(*order_metric_aggs()), tables
    )


def build_customer_scorecard(
    tables: SalesTables, weights: Mapping[str, Number] = CUSTOMER_WEIGHTS
) -> DataFrame:
    """Score customers 0 to 100 on revenue, frequency and order value, and add a composite score."""
    metrics = compute_customer_totals(tables).select(
        "customer_id",
        "total_revenue",
        "order_count",
        avg_order_value_for_ranking().alias("order_value"),
    )
    score_to_metric = {
        "revenue_score": "total_revenue",
        "frequency_score": "order_count",
        "order_value_score": "order_value",
    }
    scores = add_percent_rank_scores(metrics, score_to_metric).select(
        "customer_id", *score_to_metric
    )
    return add_composite_score(scores, weights)


def assign_customer_quadrants(tables: SalesTables, p: Number = 0.75) -> DataFrame:
    """Assign a revenue/growth quadrant to each customer who ordered in more than one year."""
    key = "customer_id"
    annual_revenue = tables.sales_orders.groupBy(
        key, calendar_year("order_date").alias("order_year")
    ).agg(F.sum("total_due").alias("annual_revenue"))
    annual_growth = growth_years(filter_known_customers(annual_revenue, tables), key)
    return classify_growth_quadrants(growth_summary(annual_growth, key), key, p)
