"""Queries that run a streaming job from scratch over all available files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.queries.period import AS_OF
from salesvane.queries.shared_sql import (
    ACCOUNTS_CTE,
    CURRENT_ORDERS_CTE,
    SOLD_LINES_CTE,
    safe_divide_expr,
)
from salesvane.sources.staging import make_temp_path
from salesvane.streaming.first_purchases import FirstPurchaseStream
from salesvane.streaming.order_state import OrderStateStream
from salesvane.streaming.spells import SpellStream
from salesvane.streaming.totals import (
    AccountMetricsStream,
    DailyRevenueStream,
    ProductRevenueStream,
)


def stream_product_annual_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate annual product revenue from the order line stream."""
    job = ProductRevenueStream(
        spark, folder, make_temp_path(spark, "product-revenue-stream")
    )
    return job.catch_up().result()


STREAM_PRODUCT_ANNUAL_REVENUE_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT product_id, year(order_date) AS order_year, count(*) AS line_count,
       sum(line_total) AS annual_revenue
FROM sold_lines GROUP BY ALL"""


def stream_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate each account's value metrics from the order stream."""
    job = AccountMetricsStream(spark, folder, make_temp_path(spark, "account-stream"))
    return job.catch_up().result()


STREAM_CUSTOMER_METRICS_SQL = f"""
WITH {ACCOUNTS_CTE}
SELECT customer_id, territory, order_count, total_revenue,
       {safe_divide_expr("total_revenue", "order_count")} AS avg_order_value,
       first_order_date, last_order_date
FROM accounts"""


def stream_daily_territory_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and year-to-date territory revenue, updating it for late-arriving orders."""
    job = DailyRevenueStream(
        spark, folder, make_temp_path(spark, "daily-revenue-stream")
    )
    return job.catch_up().result()


STREAM_DAILY_TERRITORY_REVENUE_SQL = """
SELECT *, sum(revenue) OVER (PARTITION BY territory_id, year(order_day) ORDER BY order_day)
          AS revenue_ytd
FROM (SELECT territory_id, order_date::DATE AS order_day, count(*) AS order_count,
             sum(total_due) AS revenue
      FROM sales_orders JOIN territories USING (territory_id) GROUP BY ALL)"""


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each changed order, updated incrementally from the CDC feed."""
    job = OrderStateStream(spark, folder, make_temp_path(spark, "order-state-stream"))
    return job.catch_up().result()


STREAM_ORDER_STATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, change_id AS last_change_id, change_type = 'delete' AS deleted,
       o.customer_id, o.territory_id, o.order_date, o.total_due, change_count
FROM deciding LEFT JOIN current_orders AS o USING (order_id)"""


def stream_first_category_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first order in each category, which closes that cross-sell gap."""
    job = FirstPurchaseStream(
        spark, folder, make_temp_path(spark, "first-purchase-stream")
    )
    return job.catch_up().result()


STREAM_FIRST_CATEGORY_PURCHASE_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT customer_id, category_id, order_id AS first_order_id, order_date AS first_order_date,
       territory_id
FROM sold_lines JOIN customers USING (customer_id) JOIN territories USING (territory_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id, category_id ORDER BY order_date, order_id) = 1"""


def stream_customer_lapses(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the order stream into customer activity periods: active, lapsed or won back."""
    job = SpellStream(spark, folder, make_temp_path(spark, "spell-stream"))
    return job.catch_up().result(AS_OF)


STREAM_CUSTOMER_LAPSES_SQL = f"""
WITH paused AS (
    SELECT *, datediff('month', lag(order_date) OVER timeline, order_date) AS pause
    FROM sales_orders JOIN customers USING (customer_id)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date)),
counted AS (
    SELECT *, count(*) FILTER (pause > 12) OVER (PARTITION BY customer_id) AS last_spell,
        count(*) FILTER (pause > 12) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell
    FROM paused)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS order_count, sum(total_due) AS revenue,
       if(spell < last_spell, 'won_back',
          if(datediff('month', last_order_date, DATE '{AS_OF}') > 12, 'lapsed', 'active')) AS status
FROM counted GROUP BY customer_id, spell, last_spell"""
