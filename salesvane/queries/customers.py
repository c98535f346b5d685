"""Customer value and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.plans import customers, reports, retention
from salesvane.queries.period import AS_OF
from salesvane.queries.shared_sql import (
    ACCOUNTS_CTE,
    CUSTOMER_TYPE_EXPR,
    format_currency_expr,
    build_growth_matrix_cte,
    format_percent_expr,
    safe_divide_expr,
    rank_score_expr,
    rounded_divide_expr,
)
from salesvane.sources.tables import SalesTables

_CUSTOMER_ORDERS_JOIN = "sales_orders JOIN customers USING (customer_id)"


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, revenue, average order value and lifespan per customer and territory."""
    return customers.account_metrics(SalesTables.from_folder(spark, folder)).select(
        "customer_id",
        "territory",
        "store_id",
        "customer_type",
        "order_count",
        "total_revenue",
        "avg_order_value",
        "lifespan_days",
        "last_order_date",
    )


CUSTOMER_METRICS_SQL = f"""
WITH {ACCOUNTS_CTE}
SELECT customer_id, territory, store_id, customer_type, order_count, total_revenue,
       {safe_divide_expr("total_revenue", "order_count")} AS avg_order_value,
       last_order_date::DATE - first_order_date::DATE AS lifespan_days, last_order_date
FROM accounts"""


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 0 to 100 on revenue, frequency and order value."""
    return customers.build_customer_scorecard(SalesTables.from_folder(spark, folder))


CUSTOMER_SCORECARD_SQL = f"""
WITH totals AS (
    SELECT customer_id, sum(total_due) AS revenue, count(*) AS orders,
           {rounded_divide_expr("revenue", "orders", 4)} AS order_value
    FROM {_CUSTOMER_ORDERS_JOIN} GROUP BY customer_id),
scores AS (
    SELECT customer_id, {rank_score_expr("revenue")} AS revenue_score,
           {rank_score_expr("orders")} AS frequency_score,
           {rank_score_expr("order_value")} AS order_value_score
    FROM totals)
SELECT *, (0.5 * revenue_score + 0.3 * frequency_score + 0.2 * order_value_score)::DECIMAL(5,2)
          AS composite_score
FROM scores"""


def customer_growth_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each returning customer a BCG quadrant: star, cash cow, question mark or dog."""
    return customers.assign_customer_quadrants(
        SalesTables.from_folder(spark, folder)
    ).select("customer_id", "avg_revenue", "avg_growth_rate", "classification")


_ANNUAL_REVENUE_SELECT = f"SELECT customer_id, year(order_date), sum(total_due) FROM {_CUSTOMER_ORDERS_JOIN} GROUP BY ALL"
CUSTOMER_GROWTH_QUADRANTS_SQL = f"""
WITH {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT)}
SELECT id AS customer_id, revenue AS avg_revenue, growth AS avg_growth_rate, classification
FROM matrix"""


def customer_revenue_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full customer listing, formatted for display and sorted by revenue descending."""
    return reports.build_account_listing(
        SalesTables.from_folder(spark, folder), AS_OF.year
    )


CUSTOMER_REVENUE_LISTING_SQL = f"""
WITH {ACCOUNTS_CTE},
listed AS (
    SELECT customer_id, territory, sum(total_due) AS revenue, count(*) AS orders,
           sum(if(year(order_date) = {AS_OF.year}, total_due, 0)) AS this_year,
           sum(if(year(order_date) = {AS_OF.year - 1}, total_due, 0)) AS last_year
    FROM account_orders GROUP BY ALL)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id, territory) AS line_number,
       customer_id, territory, {format_currency_expr("revenue")} AS total_revenue,
       {format_currency_expr("revenue", "orders")} AS avg_order_value,
       {format_percent_expr("this_year - last_year", "last_year")} AS yoy_growth
FROM listed
ORDER BY line_number"""


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and cumulative revenue per customer, by monthly cohort and cohort age."""
    return retention.compute_cohort_lifetime_value(
        SalesTables.from_folder(spark, folder)
    )


COHORT_LIFETIME_VALUE_SQL = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
              AS cohort_month
    FROM {_CUSTOMER_ORDERS_JOIN}),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1),
ages AS (
    SELECT cohort_month, datediff('month', cohort_month, order_date) AS age_months,
           count(DISTINCT customer_id) AS active_customers, sum(total_due) AS revenue
    FROM placed GROUP BY ALL)
SELECT cohort_month, age_months, cohort_size, active_customers,
       active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY age_months))::DOUBLE / cohort_size
           AS lifetime_value
FROM ages JOIN cohorts USING (cohort_month)"""


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize intervals between orders, to check whether 12 inactive months indicate churn."""
    return retention.compute_repurchase_intervals(
        SalesTables.from_folder(spark, folder)
    )


REPURCHASE_INTERVALS_SQL = f"""
WITH waits AS (
    SELECT *,
        lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous,
        order_date::DATE - previous::DATE AS wait
    FROM {_CUSTOMER_ORDERS_JOIN})
SELECT {CUSTOMER_TYPE_EXPR} AS customer_type, year(order_date) AS order_year, count(*) AS interval_count,
       avg(wait) AS mean_days, quantile_cont(wait, 0.5) AS median_days,
       quantile_cont(wait, 0.75) AS p75_days,
       count(*) FILTER (datediff('month', previous, order_date) > 12) AS returns_after_lapse
FROM waits WHERE previous IS NOT NULL GROUP BY ALL"""
