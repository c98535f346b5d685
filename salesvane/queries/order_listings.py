"""Short order drill-down queries for reconciling report figures with the underlying rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from salesvane.functions import labels
from salesvane.functions.dates import calendar_year, calendar_days_between, month_start
from salesvane.functions.numbers import sum_money, ratio
from salesvane.functions.text import currency_text
from salesvane.operators.growth import period_growth
from salesvane.operators.percentiles import add_percentile_thresholds
from salesvane.plans.relations import (
    get_categorised_lines,
    get_customer_orders,
    join_orders_salted,
    filter_known_territories,
    with_orders,
    with_territory,
)
from salesvane.queries.period import AS_OF
from salesvane.queries.shared_sql import (
    CUSTOMER_TYPE_EXPR,
    TERRITORY_LABEL_EXPR,
    SOLD_LINES_CTE,
    format_currency_expr,
    safe_divide_expr,
)
from salesvane.sources.staging import mark_materialized
from salesvane.sources.tables import SalesTables

_TERRITORY_ORDERS_JOIN = "sales_orders JOIN territories USING (territory_id)"


def _load_territory_orders(spark: SparkSession, folder: str) -> DataFrame:
    tables = SalesTables.from_folder(spark, folder)
    return filter_known_territories(tables.sales_orders, tables)


def _load_territory_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    tables = SalesTables.from_folder(spark, folder)
    return (
        filter_known_territories(tables.sales_orders, tables)
        .groupBy("territory_id", "customer_id")
        .agg(F.sum("total_due").alias("spent"))
        .join(tables.customers, "customer_id")
    )


def order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders after schema validation."""
    return SalesTables.from_folder(spark, folder).sales_orders


ORDER_EXTRACT_SQL = "SELECT * FROM sales_orders"


def orders_with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders with their reporting year and month."""
    return order_extract(spark, folder).withColumns(
        {
            "order_year": calendar_year("order_date"),
            "order_month": month_start("order_date"),
        }
    )


ORDERS_WITH_CALENDAR_SQL = """
SELECT *, year(order_date) AS order_year, date_trunc('month', order_date)::DATE AS order_month
FROM sales_orders"""


def order_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's territory label, or null if it has no matching territory."""
    tables = SalesTables.from_folder(spark, folder)
    return with_territory(tables.sales_orders, tables, "left").select(
        "order_id", "territory"
    )


ORDER_REGIONS_SQL = f"""
SELECT order_id, {TERRITORY_LABEL_EXPR} AS territory
FROM sales_orders LEFT JOIN territories USING (territory_id)"""


def orders_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders from known customers, with the customer's store ID if there is one."""
    tables = SalesTables.from_folder(spark, folder)
    orders = join_orders_salted(tables.sales_orders, tables, tables.customers)
    return orders.select("order_id", "customer_id", "store_id", "total_due")


ORDERS_WITH_STORE_SQL = """
SELECT order_id, customer_id, store_id, total_due
FROM sales_orders JOIN customers USING (customer_id)"""


def unplaced_business_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return business orders with no territory, whose large amounts go unattributed."""
    tables = SalesTables.from_folder(spark, folder)
    business_customers = tables.customers.filter(isnotnull("store_id"))
    orders = join_orders_salted(
        tables.sales_orders.filter(isnull("territory_id")), tables, business_customers
    )
    return orders.select("order_id", "customer_id", "store_id", "total_due")


UNPLACED_BUSINESS_ORDERS_SQL = (
    f"{ORDERS_WITH_STORE_SQL} WHERE territory_id IS NULL AND store_id IS NOT NULL"
)


def order_amount_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each order's amount as a currency string."""
    orders = order_extract(spark, folder)
    return orders.select("order_id", currency_text("total_due").alias("total_due"))


ORDER_AMOUNT_TEXT_SQL = f"SELECT order_id, {format_currency_expr('total_due')} AS total_due FROM sales_orders"


def order_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's age in days on the as-of date."""
    orders = order_extract(spark, folder).withColumn("as_of", lit(AS_OF))
    return orders.select(
        "order_id",
        "as_of",
        calendar_days_between("order_date", "as_of").alias("age_days"),
    )


ORDER_AGES_SQL = f"""
SELECT order_id, DATE '{AS_OF}' AS as_of, as_of - order_date::DATE AS age_days FROM sales_orders"""


def orders_against_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's amount with the exact 25th and 75th percentiles across all orders."""
    amounts = mark_materialized(
        order_extract(spark, folder).select("order_id", "total_due")
    )
    return add_percentile_thresholds(
        amounts, {"total_due": {"p25": 0.25, "p75": 0.75}}, ["order_id"]
    )


ORDERS_AGAINST_QUARTILES_SQL = """
SELECT order_id, total_due, quantile_cont(total_due::DOUBLE, 0.25) OVER () AS p25,
       quantile_cont(total_due::DOUBLE, 0.75) OVER () AS p75
FROM sales_orders"""


def order_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count order lines per order ID."""
    lines = SalesTables.from_folder(spark, folder).order_lines
    return lines.groupBy("order_id").agg(count("*").alias("line_count"))


ORDER_LINE_COUNTS_SQL = (
    "SELECT order_id, count(*) AS line_count FROM order_lines GROUP BY ALL"
)


def yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order count and billed revenue by calendar year."""
    by_year = orders_with_calendar(spark, folder).groupBy("order_year")
    return by_year.agg(
        count("*").alias("order_count"), sum_money("total_due").alias("revenue")
    )


YEARLY_REVENUE_SQL = """
SELECT year(order_date) AS order_year, count(*) AS order_count, sum(total_due) AS revenue
FROM sales_orders GROUP BY ALL"""


def yearly_sales_and_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Split each year's revenue into sales and credit notes (negative amounts)."""
    order_type = (
        when(col("total_due") < 0, "credit note").otherwise("sale").alias("kind")
    )
    by_year_and_type = orders_with_calendar(spark, folder).groupBy(
        "order_year", order_type
    )
    return by_year_and_type.agg(
        count("*").alias("order_count"), sum_money("total_due").alias("revenue")
    )


YEARLY_SALES_AND_CREDITS_SQL = """
SELECT year(order_date) AS order_year, if(total_due < 0, 'credit note', 'sale') AS kind,
       count(*) AS order_count, sum(total_due) AS revenue
FROM sales_orders GROUP BY ALL"""


def territory_mean_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average order value per territory."""
    avg_order_value = ratio(F.sum("total_due"), count("total_due")).alias(
        "avg_order_value"
    )
    return (
        _load_territory_orders(spark, folder)
        .groupBy("territory_id")
        .agg(avg_order_value)
    )


TERRITORY_MEAN_ORDER_VALUE_SQL = f"SELECT territory_id, avg(total_due) AS avg_order_value FROM {_TERRITORY_ORDERS_JOIN} GROUP BY ALL"


def territory_billed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each territory's billed revenue and its share of the total across territories."""
    by_territory = _load_territory_orders(spark, folder).groupBy("territory_id")
    share = ratio("revenue", F.sum("revenue").over(Window.partitionBy()))
    return by_territory.agg(sum_money("total_due").alias("revenue")).withColumn(
        "share", share
    )


TERRITORY_BILLED_SHARE_SQL = f"""
SELECT *, {safe_divide_expr("revenue", "sum(revenue) OVER ()")} AS share
FROM (SELECT territory_id, sum(total_due) AS revenue FROM {_TERRITORY_ORDERS_JOIN} GROUP BY ALL)"""


def territory_annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each territory's annual billed revenue with its latest prior year with orders."""
    return (
        _load_territory_orders(spark, folder)
        .groupBy("territory_id", calendar_year("order_date").alias("order_year"))
        .agg(sum_money("total_due").alias("revenue"))
        .transform(period_growth, ["territory_id"], "order_year", "revenue")
    )


TERRITORY_ANNUAL_GROWTH_SQL = f"""
SELECT *, lag(order_year) OVER years AS previous_period, lag(revenue) OVER years AS previous_value,
       {safe_divide_expr("revenue - previous_value", "previous_value")} AS growth_rate
FROM (SELECT territory_id, year(order_date) AS order_year, sum(total_due) AS revenue
      FROM {_TERRITORY_ORDERS_JOIN} GROUP BY ALL)
WINDOW years AS (PARTITION BY territory_id ORDER BY order_year)"""


def territory_revenue_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customer count and billed revenue by territory and customer type."""
    return (
        _load_territory_customer_spend(spark, folder)
        .withColumn("customer_type", labels.customer_type())
        .groupBy("territory_id", "customer_type")
        .agg(count("*").alias("customer_count"), sum_money("spent").alias("revenue"))
    )


TERRITORY_REVENUE_BY_TYPE_SQL = f"""
SELECT territory_id, {CUSTOMER_TYPE_EXPR} AS customer_type,
       count(DISTINCT customer_id) AS customer_count, sum(total_due) AS revenue
FROM {_TERRITORY_ORDERS_JOIN} JOIN customers USING (customer_id) GROUP BY ALL"""


def territory_revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average billed revenue per customer in each territory."""
    revenue_per_customer = ratio(F.sum("spent"), count("*")).alias(
        "revenue_per_customer"
    )
    return (
        _load_territory_customer_spend(spark, folder)
        .groupBy("territory_id")
        .agg(revenue_per_customer)
    )


TERRITORY_REVENUE_PER_CUSTOMER_SQL = f"""
SELECT territory_id, sum(total_due)::DOUBLE / count(DISTINCT customer_id) AS revenue_per_customer
FROM {_TERRITORY_ORDERS_JOIN} JOIN customers USING (customer_id) GROUP BY ALL"""


def territory_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum line revenue by territory and category for lines that join across all seven tables."""
    tables = SalesTables.from_folder(spark, folder)
    orders = filter_known_territories(get_customer_orders(tables), tables)
    return (
        with_orders(get_categorised_lines(tables), tables, orders)
        .groupBy("territory_id", "category_id")
        .agg(count("*").alias("line_count"), sum_money("line_total").alias("revenue"))
    )


TERRITORY_CATEGORY_REVENUE_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT territory_id, category_id, count(*) AS line_count, sum(line_total) AS revenue
FROM sold_lines JOIN customers USING (customer_id) JOIN territories USING (territory_id)
GROUP BY ALL"""
