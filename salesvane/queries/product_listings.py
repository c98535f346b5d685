"""Short drill-down queries on the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from salesvane.functions import labels
from salesvane.functions.numbers import cast_money, ratio, rounded_ratio
from salesvane.functions.text import (
    PERCENT_PLACES,
    strip_percent_formatting,
    percent_text,
)
from salesvane.operators.ranking import (
    add_percent_rank_scores,
    add_quantile_buckets,
    add_quartile_labels,
)
from salesvane.plans.cross_sell import MIN_MARGIN
from salesvane.plans.products import product_revenue, unit_margin
from salesvane.plans.relations import get_categorised_lines, join_category, with_orders
from salesvane.queries.shared_sql import (
    SOLD_LINES_CTE,
    label_lookup_expr,
    format_percent_expr,
    safe_divide_expr,
    rank_score_expr,
    rounded_divide_expr,
)
from salesvane.sources.staging import mark_materialized
from salesvane.sources.tables import SalesTables

_MARGIN_EXPR = "list_price - standard_cost"


def _load_products(spark: SparkSession, folder: str) -> DataFrame:
    return SalesTables.from_folder(spark, folder).products


def product_unit_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's unit margin at list price."""
    margin = cast_money(unit_margin()).alias("unit_margin")
    return _load_products(spark, folder).select("product_id", "product_name", margin)


PRODUCT_UNIT_MARGINS_SQL = f"SELECT product_id, product_name, ({_MARGIN_EXPR})::DECIMAL(38,4) AS unit_margin FROM products"


def product_margin_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Classify unit margins as high (above the cross-sell threshold), ordinary (> 0) or none."""
    rules = {"high": unit_margin() > MIN_MARGIN, "ordinary": unit_margin() > 0}
    band = labels.first_match(rules.items(), "none")
    return _load_products(spark, folder).select("product_id", band.alias("margin_band"))


PRODUCT_MARGIN_BANDS_SQL = f"""
SELECT product_id,
       if({_MARGIN_EXPR} <= 0, 'none', if({_MARGIN_EXPR} <= 100, 'ordinary', 'high')) AS margin_band
FROM products"""


def unprofitable_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products whose list price is positive but does not exceed their cost."""
    price = col("list_price")
    cost = col("standard_cost")
    return _load_products(spark, folder).filter((price > 0) & (cost >= price))


UNPROFITABLE_PRODUCTS_SQL = (
    "SELECT * FROM products WHERE list_price > 0 AND standard_cost >= list_price"
)


def product_returns_on_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's ROI (unit margin / cost), or null if its cost is zero."""
    roi = ratio(unit_margin(), "standard_cost")
    return _load_products(spark, folder).select("product_id", roi.alias("roi"))


PRODUCT_RETURNS_ON_COST_SQL = f"SELECT product_id, {safe_divide_expr(_MARGIN_EXPR, 'standard_cost')} AS roi FROM products"


def product_margin_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each product's unit margin as a percentage of its list price."""
    margin = percent_text(rounded_ratio(unit_margin(), "list_price", PERCENT_PLACES))
    return _load_products(spark, folder).select("product_id", margin.alias("margin"))


PRODUCT_MARGIN_TEXT_SQL = f"SELECT product_id, {format_percent_expr(_MARGIN_EXPR, 'list_price')} AS margin FROM products"


def product_margin_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Return margins as plain numeric strings, for tools that cannot parse a percent sign."""
    return product_margin_text(spark, folder).withColumn(
        "margin", strip_percent_formatting("margin")
    )


_MARGIN_POINTS_EXPR = rounded_divide_expr(f"100 * ({_MARGIN_EXPR})", "list_price", 2)
PRODUCT_MARGIN_DIGITS_SQL = (
    f"SELECT product_id, {_MARGIN_POINTS_EXPR}::VARCHAR AS margin FROM products"
)


def product_margin_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the formatted margins into percentage points so charts match the reported values."""
    return product_margin_digits(spark, folder).withColumn(
        "margin", col("margin").cast("double")
    )


PRODUCT_MARGIN_POINTS_SQL = (
    f"SELECT product_id, {_MARGIN_POINTS_EXPR}::DOUBLE AS margin FROM products"
)


def price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return products sorted by category, then by descending list price."""
    tables = SalesTables.from_folder(spark, folder)
    return (
        join_category(tables.products, tables)
        .select("category_name", "product_id", "product_name", "list_price")
        .orderBy("category_name", desc("list_price"), "product_id")
    )


PRICE_LIST_SQL = """
SELECT category_name, product_id, product_name, list_price
FROM products JOIN subcategories USING (subcategory_id) JOIN categories USING (category_id)
ORDER BY category_name, list_price DESC, product_id"""


def product_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total line revenue for each product with sales."""
    return product_revenue(SalesTables.from_folder(spark, folder))


PRODUCT_REVENUE_TOTALS_SQL = """
SELECT product_id, sum(line_total) AS revenue
FROM order_lines JOIN products USING (product_id) GROUP BY ALL"""


def products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with sales, sorted by descending revenue."""
    return product_revenue_totals(spark, folder).orderBy(desc("revenue"), "product_id")


PRODUCTS_BY_REVENUE_SQL = f"""{PRODUCT_REVENUE_TOTALS_SQL}
ORDER BY revenue DESC, product_id"""


def product_profit_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's profit from revenue, assuming all sales at the current list price."""
    tables = SalesTables.from_folder(spark, folder)
    profit = col("revenue") * ratio(unit_margin(), "list_price")
    revenue_with_prices = product_revenue(tables).join(tables.products, "product_id")
    return revenue_with_prices.select("product_id", "revenue", profit.alias("profit"))


PRODUCT_PROFIT_ESTIMATES_SQL = f"""
SELECT product_id, revenue, revenue::DOUBLE * {safe_divide_expr(_MARGIN_EXPR, "list_price")} AS profit
FROM ({PRODUCT_REVENUE_TOTALS_SQL}) JOIN products USING (product_id)"""


def product_revenue_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each product with sales by its revenue percent rank (0-100)."""
    return add_percent_rank_scores(
        product_revenue_totals(spark, folder), {"revenue_score": "revenue"}
    )


PRODUCT_REVENUE_SCORES_SQL = f"SELECT *, {rank_score_expr('revenue')} AS revenue_score FROM ({PRODUCT_REVENUE_TOTALS_SQL})"


def product_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product independent quartiles for list price and unit margin."""
    products = mark_materialized(_load_products(spark, folder))
    quartiles = {"price_quartile": "list_price", "margin_quartile": unit_margin()}
    return add_quantile_buckets(products, quartiles, 4, ["product_id"]).select(
        "product_id", *quartiles
    )


PRODUCT_QUARTILES_SQL = f"""
SELECT product_id, ntile(4) OVER (ORDER BY list_price, product_id) AS price_quartile,
       ntile(4) OVER (ORDER BY {_MARGIN_EXPR}, product_id) AS margin_quartile
FROM products"""


def product_quartile_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product quartiles with the labels used in reports."""
    label_columns = {
        "price_ranking": "price_quartile",
        "margin_ranking": "margin_quartile",
    }
    return add_quartile_labels(product_quartiles(spark, folder), label_columns)


PRODUCT_QUARTILE_LABELS_SQL = f"""
SELECT *, {label_lookup_expr("price_quartile", labels.QUARTILE_LABELS)} AS price_ranking,
       {label_lookup_expr("margin_quartile", labels.QUARTILE_LABELS)} AS margin_ranking
FROM ({PRODUCT_QUARTILES_SQL})"""


def category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts of customers and products sold per category."""
    tables = SalesTables.from_folder(spark, folder)
    return (
        with_orders(get_categorised_lines(tables), tables)
        .groupBy("category_id")
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )


CATEGORY_REACH_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT category_id, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT product_id) AS product_count
FROM sold_lines GROUP BY ALL"""
