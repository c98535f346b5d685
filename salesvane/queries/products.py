"""Queries on product revenue and growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesvane.functions import labels
from salesvane.operators import growth, percentiles
from salesvane.plans import products, reports
from salesvane.queries.shared_sql import (
    SOLD_LINES_CTE,
    format_currency_expr,
    build_growth_matrix_cte,
    format_percent_expr,
    safe_divide_expr,
    rounded_divide_expr,
)
from salesvane.sources.tables import SalesTables

_ANNUAL_REVENUE_SELECT = (
    "SELECT product_id, year(order_date), sum(line_total) FROM sold_lines GROUP BY ALL"
)


def product_annual_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line revenue by product and calendar year."""
    return products.compute_product_annual_revenue(
        SalesTables.from_folder(spark, folder)
    ).select(
        "product_id",
        "product_name",
        col("category_name").alias("product_category"),
        "list_price",
        "order_year",
        "annual_revenue",
    )


PRODUCT_ANNUAL_REVENUE_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT product_id, product_name, category_name AS product_category, list_price,
       year(order_date) AS order_year, sum(line_total) AS annual_revenue
FROM sold_lines GROUP BY ALL"""


def period_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's annual revenue with its latest prior year with sales."""
    annual_revenue = products.compute_product_annual_revenue(
        SalesTables.from_folder(spark, folder)
    )
    return growth.period_growth(
        annual_revenue, ["product_id"], "order_year", "annual_revenue"
    ).select(
        "product_id",
        "order_year",
        "annual_revenue",
        col("previous_period").alias("previous_year"),
        col("previous_value").alias("previous_revenue"),
        "growth_rate",
    )


PERIOD_GROWTH_SQL = f"""
WITH {SOLD_LINES_CTE}, annual(product_id, order_year, annual_revenue) AS ({_ANNUAL_REVENUE_SELECT})
SELECT later.*, earlier.order_year AS previous_year, earlier.annual_revenue AS previous_revenue,
       {safe_divide_expr("later.annual_revenue - previous_revenue", "previous_revenue")} AS growth_rate
FROM annual AS later ASOF LEFT JOIN annual AS earlier
    ON later.product_id = earlier.product_id AND later.order_year > earlier.order_year"""


def product_growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average each product's revenue and growth over the years with a non-null growth rate."""
    annual_growth = products.compute_product_annual_growth(
        SalesTables.from_folder(spark, folder)
    )
    return growth.growth_summary(annual_growth, "product_id").drop(
        "revenue_sum", "growth_sum"
    )


PRODUCT_GROWTH_SUMMARY_SQL = f"""
WITH {SOLD_LINES_CTE}, {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT)}
SELECT id AS product_id, n AS growth_years, revenue AS avg_revenue, growth AS avg_growth_rate
FROM means"""


def percentile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's average revenue and growth, with their p25 and p75 across products."""
    thresholds = {
        "avg_revenue": {"revenue_p25": 0.25, "revenue_p75": 0.75},
        "avg_growth_rate": {"growth_p25": 0.25, "growth_p75": 0.75},
    }
    summary = product_growth_summary(spark, folder)
    return percentiles.add_percentile_thresholds(summary, thresholds, ["product_id"])


PERCENTILE_THRESHOLDS_SQL = f"""
SELECT *, quantile_cont(avg_revenue, 0.25) OVER () AS revenue_p25,
       quantile_cont(avg_revenue, 0.75) OVER () AS revenue_p75,
       quantile_cont(avg_growth_rate, 0.25) OVER () AS growth_p25,
       quantile_cont(avg_growth_rate, 0.75) OVER () AS growth_p75
FROM ({PRODUCT_GROWTH_SUMMARY_SQL})"""


def growth_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unformatted growth matrix by product ID, with revenue and growth thresholds."""
    quadrants = products.assign_product_quadrants(
        SalesTables.from_folder(spark, folder)
    )
    return quadrants.drop("growth_years", "revenue_sum", "growth_sum")


GROWTH_QUADRANTS_SQL = f"""
WITH {SOLD_LINES_CTE}, {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT)}
SELECT id AS product_id, revenue AS avg_revenue, growth AS avg_growth_rate,
       quantile_cont(revenue, 0.75) OVER () AS revenue_cut,
       quantile_cont(growth, 0.75) OVER () AS growth_cut, classification
FROM matrix"""

_MATRIX_REPORT_SELECT = f"""
SELECT category_name AS product_category, product_name,
       {format_currency_expr("revenue_sum", "n")} AS average_revenue,
       {format_percent_expr("growth_sum", "n")} AS average_growth_rate,
       classification AS product_classification
FROM matrix JOIN products ON id = product_id
JOIN subcategories USING (subcategory_id) JOIN categories USING (category_id)
ORDER BY category_name, revenue DESC, id"""


def product_growth_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report that classifies each product as a star, cash cow, question mark or dog."""
    return reports.product_growth_matrix(SalesTables.from_folder(spark, folder))


PRODUCT_GROWTH_MATRIX_SQL = f"WITH {SOLD_LINES_CTE}, {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT)} {_MATRIX_REPORT_SELECT}"


def product_growth_matrix_yearly_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the growth matrix with thresholds from product-year rows instead of product averages."""
    tables = SalesTables.from_folder(spark, folder)
    return reports.product_growth_matrix(tables, threshold_grain="product_year")


PRODUCT_GROWTH_MATRIX_YEARLY_CUTS_SQL = f"WITH {SOLD_LINES_CTE}, {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT, cuts_from='years')} {_MATRIX_REPORT_SELECT}"


def subcategory_growth_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the revenue and growth matrix at the subcategory grain."""
    return products.assign_subcategory_quadrants(
        SalesTables.from_folder(spark, folder)
    ).select(
        "subcategory_id",
        "category_name",
        "avg_revenue",
        "avg_growth_rate",
        "classification",
    )


SUBCATEGORY_GROWTH_MATRIX_SQL = f"""
WITH {SOLD_LINES_CTE}, {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT.replace("product_id", "subcategory_id"))}
SELECT subcategory_id, category_name, revenue AS avg_revenue, growth AS avg_growth_rate,
       classification
FROM matrix JOIN subcategories ON id = subcategory_id JOIN categories USING (category_id)"""


def territory_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each territory's revenue by product growth quadrant."""
    return products.compute_territory_product_mix(
        SalesTables.from_folder(spark, folder)
    )


TERRITORY_PRODUCT_MIX_SQL = f"""
WITH {SOLD_LINES_CTE}, {build_growth_matrix_cte(_ANNUAL_REVENUE_SELECT)},
mix AS (
    SELECT territory_id,
           coalesce(classification, '{labels.UNCLASSIFIED}') AS product_classification,
           count(DISTINCT product_id) AS product_count, sum(line_total) AS revenue
    FROM sold_lines JOIN territories USING (territory_id) LEFT JOIN matrix ON id = product_id
    GROUP BY ALL)
SELECT *, {safe_divide_expr("revenue", "sum(revenue) OVER (PARTITION BY territory_id)")} AS revenue_share
FROM mix"""


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue, with individual and cumulative shares (Pareto curve)."""
    return products.compute_product_revenue_share(
        SalesTables.from_folder(spark, folder)
    )


PRODUCT_REVENUE_SHARE_SQL = f"""
SELECT *, row_number() OVER ranking AS revenue_rank,
       {safe_divide_expr("revenue", "sum(revenue) OVER ()")} AS revenue_share,
       {safe_divide_expr("sum(revenue) OVER ranking", "sum(revenue) OVER ()")} AS cumulative_share
FROM (SELECT product_id, sum(line_total) AS revenue
      FROM order_lines JOIN products USING (product_id) GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)"""


def product_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each product's monthly revenue; more stable than average growth."""
    return products.fit_product_revenue_trend(SalesTables.from_folder(spark, folder))


PRODUCT_REVENUE_TREND_SQL = f"""
WITH {SOLD_LINES_CTE},
monthly AS (
    SELECT product_id, 12 * year(order_date) + month(order_date) AS m, sum(line_total) AS revenue
    FROM sold_lines GROUP BY ALL),
series AS (
    SELECT product_id, m - first_month AS x, coalesce(revenue, 0)::DOUBLE AS y
    FROM (SELECT product_id, min(m) AS first_month, unnest(generate_series(min(m), max(m))) AS m
          FROM monthly GROUP BY product_id)
    LEFT JOIN monthly USING (product_id, m))
SELECT product_id, count(*) AS month_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM series GROUP BY product_id HAVING month_count >= 3"""


def category_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year growth and trailing 12-month revenue per category and month."""
    return products.compute_category_monthly_growth(
        SalesTables.from_folder(spark, folder)
    )


CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH {SOLD_LINES_CTE},
monthly AS (
    SELECT category_id, date_trunc('month', order_date)::DATE AS order_month,
           sum(line_total) AS sold
    FROM sold_lines GROUP BY ALL),
grid AS (
    SELECT category_id, unnest((
        SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM monthly
    ))::DATE AS order_month
    FROM (SELECT DISTINCT category_id FROM monthly)),
series AS (
    SELECT grid.*, coalesce(sold, 0) AS revenue,
           lag(coalesce(sold, 0), 12) OVER timeline AS revenue_year_before,
           sum(coalesce(sold, 0)) OVER (timeline ROWS 11 PRECEDING) AS trailing_revenue
    FROM grid LEFT JOIN monthly USING (category_id, order_month)
    WINDOW timeline AS (PARTITION BY category_id ORDER BY order_month))
SELECT category_id, order_month, revenue, revenue_year_before,
       {safe_divide_expr("revenue - revenue_year_before", "revenue_year_before")} AS yoy_growth,
       trailing_revenue
FROM series"""


def percent_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's formatted ROI and the return projected from that rounded value."""
    return products.compute_formatted_roi(SalesTables.from_folder(spark, folder))


PERCENT_TEXT_ROUND_TRIP_SQL = f"""
SELECT product_id, {format_percent_expr("list_price - standard_cost", "standard_cost")} AS roi_text,
       {rounded_divide_expr("list_price - standard_cost", "standard_cost", 4)}::DOUBLE AS roi,
       standard_cost::DOUBLE * roi AS projected_return
FROM products"""
