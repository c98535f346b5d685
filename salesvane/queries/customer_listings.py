"""Customer drill-down queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from salesvane.functions import labels
from salesvane.functions.dates import (
    calendar_year,
    calendar_days_between,
    calendar_months_between,
)
from salesvane.functions.numbers import rounded_ratio
from salesvane.operators.growth import growth_summary, growth_years
from salesvane.operators.ranking import add_quantile_buckets
from salesvane.operators.shares import add_share_of_total
from salesvane.plans.cross_sell import CrossSellAnalysis
from salesvane.plans.customers import compute_customer_totals
from salesvane.queries.cross_sell import GAPS_CTES
from salesvane.queries.period import AS_OF
from salesvane.queries.shared_sql import (
    CUSTOMER_TYPE_EXPR,
    build_growth_matrix_cte,
    safe_divide_expr,
    rounded_divide_expr,
)
from salesvane.sources.tables import SalesTables

_PER_CUSTOMER_CLAUSE = (
    "FROM sales_orders JOIN customers USING (customer_id) GROUP BY customer_id"
)


def _load_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    return compute_customer_totals(SalesTables.from_folder(spark, folder))


def customer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer as a consumer or a business."""
    customers_df = SalesTables.from_folder(spark, folder).customers
    return customers_df.withColumn("customer_type", labels.customer_type())


CUSTOMER_TYPES_SQL = f"SELECT *, {CUSTOMER_TYPE_EXPR} AS customer_type FROM customers"


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with no orders, who are therefore excluded from segmentation."""
    tables = SalesTables.from_folder(spark, folder)
    buyer_ids_df = tables.sales_orders.select("customer_id").distinct()
    return tables.customers.join(buyer_ids_df, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = (
    "SELECT * FROM customers ANTI JOIN sales_orders USING (customer_id)"
)


def customer_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (customer_id, territory_id) pairs in the orders."""
    orders_df = SalesTables.from_folder(spark, folder).sales_orders
    return orders_df.select("customer_id", "territory_id").distinct()


CUSTOMER_TERRITORIES_SQL = "SELECT DISTINCT customer_id, territory_id FROM sales_orders"


def customer_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first and last order date."""
    return _load_customer_totals(spark, folder).select(
        "customer_id", "first_order_date", "last_order_date"
    )


CUSTOMER_ORDER_DATES_SQL = f"""
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
{_PER_CUSTOMER_CLAUSE}"""


def customer_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days between each customer's first and last order."""
    lifespan_days = calendar_days_between("first_order_date", "last_order_date")
    return _load_customer_totals(spark, folder).select(
        "customer_id", lifespan_days.alias("lifespan_days")
    )


CUSTOMER_LIFESPANS_SQL = f"""
SELECT customer_id, max(order_date)::DATE - min(order_date)::DATE AS lifespan_days
{_PER_CUSTOMER_CLAUSE}"""


def customer_idle_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of calendar months since each customer's last order in any territory."""
    idle_months = calendar_months_between("last_order_date", AS_OF)
    return _load_customer_totals(spark, folder).select(
        "customer_id", idle_months.alias("idle_months")
    )


CUSTOMER_IDLE_MONTHS_SQL = f"""
SELECT customer_id, datediff('month', max(order_date), DATE '{AS_OF}') AS idle_months
{_PER_CUSTOMER_CLAUSE}"""


def customers_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per customer, sorted by last order date descending."""
    sorted_df = _load_customer_totals(spark, folder).orderBy(
        desc("last_order_date"), "customer_id"
    )
    return sorted_df.select("customer_id", "total_revenue")


CUSTOMERS_BY_RECENCY_SQL = f"""
SELECT customer_id, sum(total_due) AS total_revenue {_PER_CUSTOMER_CLAUSE}
ORDER BY max(order_date) DESC, customer_id"""


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with more than one order."""
    repeat_customers_df = _load_customer_totals(spark, folder).filter(
        col("order_count") > 1
    )
    return repeat_customers_df.select("customer_id", "order_count", "total_revenue")


REPEAT_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS order_count, sum(total_due) AS total_revenue
{_PER_CUSTOMER_CLAUSE} HAVING count(*) > 1"""


def customer_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's average order value, rounded to two decimal places."""
    avg_order_value = rounded_ratio("total_revenue", "order_count", 2)
    return _load_customer_totals(spark, folder).select(
        "customer_id", avg_order_value.alias("avg_order_value")
    )


CUSTOMER_ORDER_VALUES_SQL = f"""
SELECT customer_id, {rounded_divide_expr("sum(total_due)", "count(*)", 2)}::DECIMAL(28,2) AS avg_order_value
{_PER_CUSTOMER_CLAUSE}"""


def customer_revenue_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's revenue decile, where 10 is the highest."""
    revenue_df = _load_customer_totals(spark, folder).select(
        "customer_id", "total_revenue"
    )
    return add_quantile_buckets(
        revenue_df, {"decile": "total_revenue"}, 10, ["customer_id"]
    )


CUSTOMER_REVENUE_DECILES_SQL = f"""
SELECT *, ntile(10) OVER (ORDER BY total_revenue, customer_id) AS decile
FROM (SELECT customer_id, sum(total_due) AS total_revenue {_PER_CUSTOMER_CLAUSE})"""


def customer_revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's share of total customer revenue."""
    revenue_df = _load_customer_totals(spark, folder).select(
        "customer_id", "total_revenue"
    )
    return add_share_of_total(revenue_df, "total_revenue", "revenue_share")


CUSTOMER_REVENUE_SHARES_SQL = f"""
SELECT *, {safe_divide_expr("total_revenue", "sum(total_revenue) OVER ()")} AS revenue_share
FROM (SELECT customer_id, sum(total_due) AS total_revenue {_PER_CUSTOMER_CLAUSE})"""


def store_growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return average annual revenue and growth per store, aggregated across its branches."""
    tables = SalesTables.from_folder(spark, folder)
    return (
        tables.sales_orders.groupBy(
            "customer_id", calendar_year("order_date").alias("order_year")
        )
        .agg(F.sum("total_due").alias("spent"))
        .join(tables.customers.filter(isnotnull("store_id")), "customer_id")
        .groupBy("store_id", "order_year")
        .agg(F.sum("spent").alias("annual_revenue"))
        .transform(growth_years, "store_id")
        .transform(growth_summary, "store_id")
        .drop("revenue_sum", "growth_sum")
    )


_STORE_ANNUAL_REVENUE_SELECT = """
SELECT store_id, year(order_date), sum(total_due)
FROM sales_orders JOIN customers USING (customer_id) WHERE store_id IS NOT NULL GROUP BY ALL"""

STORE_GROWTH_SUMMARY_SQL = f"""
WITH {build_growth_matrix_cte(_STORE_ANNUAL_REVENUE_SELECT)}
SELECT id AS store_id, n AS growth_years, revenue AS avg_revenue, growth AS avg_growth_rate
FROM means"""


def account_offer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per account and high-margin category, flagging those not yet purchased."""
    return CrossSellAnalysis(SalesTables.from_folder(spark, folder)).coverage()


ACCOUNT_OFFER_COVERAGE_SQL = f"""
WITH {GAPS_CTES}
SELECT customer_id, territory, category_id, true AS is_gap FROM gaps
UNION ALL
SELECT customer_id, territory, category_id, false
FROM accounts JOIN bought USING (customer_id) JOIN offers USING (category_id)"""
