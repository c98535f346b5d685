"""Queries that run each batch job from scratch in a new shared directory and read its output."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.jobs import validation
from salesvane.jobs.account_figures import refresh_account_figures
from salesvane.jobs.order_ledger import OrderLedger
from salesvane.jobs.product_revenue import restate_product_revenue, get_restatements
from salesvane.jobs.report_pack import write_report_pack
from salesvane.jobs.sales_fact import build_sales_fact, read_sales_fact
from salesvane.jobs.segment_history import update_segment_history
from salesvane.queries import allocation, cross_sell, products, segments, territories
from salesvane.queries.period import AS_OF, YEAR_ENDS
from salesvane.queries.shared_sql import (
    CURRENT_ORDERS_CTE,
    CUSTOMER_TYPE_EXPR,
    TERRITORY_LABEL_EXPR,
    build_segments_cte,
)
from salesvane.sources.staging import make_temp_path
from salesvane.sources.tables import SalesTables


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six reports and return their row and column counts."""
    return write_report_pack(spark, folder, make_temp_path(spark, "reports"), AS_OF)


REPORT_PACK_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {sql}\n)) AS column_count FROM ({sql}\n)"
    for report, sql in {
        "territory_quartiles": territories.TERRITORY_QUARTILES_SQL,
        "product_growth_matrix": products.PRODUCT_GROWTH_MATRIX_SQL,
        "customer_segments": segments.CUSTOMER_SEGMENTS_SQL,
        "cross_sell_priority": cross_sell.CROSS_SELL_PRIORITY_SQL,
        "territory_scorecard": territories.TERRITORY_SCORECARD_SQL,
        "budget_allocation": allocation.BUDGET_ALLOCATION_SQL,
    }.items()
)


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate primary keys, foreign keys and divisors; write violations and count them by rule."""
    tables = SalesTables.from_folder(spark, folder)
    return validation.validate_sources(tables, make_temp_path(spark, "validation"))


_FOREIGN_KEYS = [
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "territory_id", "territories"),
    ("order_lines", "order_id", "sales_orders"),
    ("order_lines", "product_id", "products"),
    ("products", "subcategory_id", "subcategories"),
    ("subcategories", "category_id", "categories"),
]
_DUPLICATE_COUNT_TEMPLATE = "count(*) - count(DISTINCT {0})"
_ORPHAN_COUNT_TEMPLATE = (
    "count({0}) FILTER ({0} NOT IN (SELECT {0} FROM {1} WHERE {0} IS NOT NULL))"
)

SOURCE_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
    f"count(*) AS rows_checked, {violations_expr} AS violations FROM {table}"
    for table, column, rule, violations_expr in [
        *(
            (t, c, "duplicate_key", _DUPLICATE_COUNT_TEMPLATE.format(c))
            for c, t in validation.PRIMARY_KEY_TABLES.items()
        ),
        *(
            (t, c, "null_reference", f"count(*) - count({c})")
            for t, c, _ in _FOREIGN_KEYS
        ),
        *(
            (t, c, "unknown_reference", _ORPHAN_COUNT_TEMPLATE.format(c, parent))
            for t, c, parent in _FOREIGN_KEYS
        ),
        (
            "sales_orders",
            "order_id",
            "no_lines",
            _ORPHAN_COUNT_TEMPLATE.format("order_id", "order_lines"),
        ),
        (
            "territories",
            "sales_last_year",
            "zero_divisor",
            "count(*) FILTER (sales_last_year = 0)",
        ),
        ("territories", "cost_ytd", "zero_divisor", "count(*) FILTER (cost_ytd = 0)"),
    ]
)


def sales_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the line-level sales fact table and return all rows, including quarantined ones."""
    output_path = make_temp_path(spark, "sales-fact")
    build_sales_fact(SalesTables.from_folder(spark, folder), output_path)
    return read_sales_fact(spark, output_path, outcome=None)


SALES_FACT_BUILD_SQL = f"""
SELECT l.order_id, l.product_id, line_total, o.customer_id,
       if(c.customer_id IS NULL, NULL, {CUSTOMER_TYPE_EXPR}) AS customer_type,
       o.territory_id, {TERRITORY_LABEL_EXPR} AS territory, order_date, year(order_date) AS order_year,
       p.subcategory_id, s.category_id, category_name,
       ['order', 'customer', 'territory', 'product', 'subcategory', 'category'][list_position(
           [o.order_id IS NULL, c.customer_id IS NULL, t.territory_id IS NULL,
            p.product_id IS NULL, s.subcategory_id IS NULL, g.category_id IS NULL], true)
       ] AS missing
FROM order_lines AS l
LEFT JOIN sales_orders AS o ON o.order_id = l.order_id
LEFT JOIN customers AS c ON c.customer_id = o.customer_id
LEFT JOIN territories AS t ON t.territory_id = o.territory_id
LEFT JOIN products AS p ON p.product_id = l.product_id
LEFT JOIN subcategories AS s ON s.subcategory_id = p.subcategory_id
LEFT JOIN categories AS g ON g.category_id = s.category_id"""


def _create_ledger(tables: SalesTables) -> OrderLedger:
    ledger = OrderLedger(tables.spark, make_temp_path(tables.spark, "order-ledger"))
    ledger.load(tables.sales_orders)
    return ledger


def order_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into a stored copy of the orders and return the merged table."""
    tables = SalesTables.from_folder(spark, folder)
    changes_df = tables.order_changes
    ledger = _create_ledger(tables)
    ledger.apply(changes_df)
    return ledger.orders()


ORDER_CHANGES_MERGE_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM current_orders"


def customer_metrics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write account metrics, then incrementally refresh accounts affected by the change feed."""
    tables = SalesTables.from_folder(spark, folder)
    ledger = _create_ledger(tables)
    output_path = make_temp_path(spark, "account-figures")
    refresh_account_figures(tables, ledger, output_path)
    ledger.apply(tables.order_changes)
    return refresh_account_figures(tables, ledger, output_path).read()


CUSTOMER_METRICS_REFRESH_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, {TERRITORY_LABEL_EXPR} AS territory, count(*) AS order_count, sum(total_due) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM current_orders JOIN customers USING (customer_id) JOIN territories USING (territory_id)
GROUP BY ALL"""


def product_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Write annual product revenue, restate it for the change feed and return the changed rows."""
    tables = SalesTables.from_folder(spark, folder)
    ledger = _create_ledger(tables)
    output_path = make_temp_path(spark, "product-revenue")
    initial_version = restate_product_revenue(tables, ledger, output_path).version()
    ledger.apply(tables.order_changes)
    return get_restatements(
        restate_product_revenue(tables, ledger, output_path), since=initial_version
    )


PRODUCT_REVENUE_RESTATEMENT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
both_states AS (
    SELECT order_id, order_date, false AS is_current FROM sales_orders
    UNION ALL SELECT order_id, order_date, true FROM current_orders)
SELECT product_id, year(order_date) AS order_year,
       sum(line_total) FILTER (NOT is_current) AS revenue_before,
       sum(line_total) FILTER (is_current) AS revenue_after,
       coalesce(revenue_after, 0) - coalesce(revenue_before, 0) AS difference
FROM order_lines JOIN both_states USING (order_id) JOIN products USING (product_id)
JOIN subcategories USING (subcategory_id) JOIN categories USING (category_id)
GROUP BY product_id, order_year HAVING revenue_before IS DISTINCT FROM revenue_after"""


def customer_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the SCD Type 2 segment history for past year ends, then update it to ``AS_OF``."""
    tables = SalesTables.from_folder(spark, folder)
    output_path = make_temp_path(spark, "segment-history")
    update_segment_history(tables, output_path, YEAR_ENDS)
    return update_segment_history(tables, output_path, [AS_OF]).read()


CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH {build_segments_cte([*YEAR_ENDS, AS_OF], counted="order_date::DATE <= cut_off")},
starts AS (
    SELECT * FROM segments
    QUALIFY customer_segment IS DISTINCT FROM
        lag(customer_segment) OVER (PARTITION BY customer_id, territory ORDER BY cut_off))
SELECT customer_id, territory, cut_off AS valid_from,
       lead(cut_off) OVER (PARTITION BY customer_id, territory ORDER BY cut_off) AS valid_to,
       customer_segment
FROM starts"""
