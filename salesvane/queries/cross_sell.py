"""Cross-sell opportunity and category affinity queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesvane.functions import labels
from salesvane.plans import affinity, cross_sell, reports, segments
from salesvane.queries.period import AS_OF
from salesvane.queries.shared_sql import (
    SEGMENTS_CTE,
    SOLD_LINES_CTE,
    format_currency_expr,
    label_lookup_expr,
    safe_divide_expr,
    rounded_divide_expr,
)
from salesvane.sources.tables import SalesTables

GAPS_CTES = f"""{SOLD_LINES_CTE}, {SEGMENTS_CTE},
offers AS (
    SELECT category_id, category_name, sum(list_price - standard_cost) AS margins,
           count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
           {safe_divide_expr("margins", "line_count")} AS avg_margin
    FROM sold_lines GROUP BY category_id, category_name HAVING margins > 100 * line_count),
bought AS (
    SELECT DISTINCT customer_id, category_id
    FROM sold_lines SEMI JOIN account_orders USING (order_id)),
gaps AS (
    SELECT * FROM (
        SELECT customer_id, territory, unnest((SELECT list(category_id) FROM offers)) AS category_id
        FROM accounts)
    ANTI JOIN bought USING (customer_id, category_id) JOIN offers USING (category_id))"""


def build_priority_ctes(threshold_grain: str = "territory") -> str:
    """Build the ``priorities`` CTEs, with the threshold from gap counts per ``threshold_grain``."""
    return f"""
totals AS (
    SELECT territory, count(*) AS targets, count(DISTINCT category_name) AS opportunities,
           sum({rounded_divide_expr("2.5 * margins", "line_count", 14)}) AS revenue,
           (SELECT quantile_cont(n, 0.75)
            FROM (SELECT count(*) AS n FROM gaps GROUP BY {threshold_grain})) AS cut
    FROM gaps GROUP BY territory),
priorities AS (
    SELECT *, {label_lookup_expr("1 + (targets < cut)::INT + (targets < cut / 2)::INT", labels.PRIORITY_LABELS)}
              AS opportunity_priority
    FROM totals)"""


def _load_analysis(spark: SparkSession, folder: str) -> cross_sell.CrossSellAnalysis:
    return cross_sell.CrossSellAnalysis(SalesTables.from_folder(spark, folder))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct categories each customer has purchased in each territory."""
    return cross_sell.get_purchase_history(SalesTables.from_folder(spark, folder))


PURCHASE_HISTORY_SQL = f"""
WITH {GAPS_CTES}
SELECT DISTINCT o.customer_id, store_id, o.territory_id, territory, category_id, category_name
FROM sold_lines JOIN account_orders AS o USING (order_id)"""


def high_margin_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-sell candidate categories, with an average margin above 100 per order line."""
    return (
        _load_analysis(spark, folder)
        .offers_with_buyers()
        .select(
            "category_id", "category_name", "avg_margin", "line_count", "customer_count"
        )
    )


HIGH_MARGIN_CATEGORIES_SQL = f"""
WITH {GAPS_CTES} SELECT category_id, category_name, avg_margin, line_count, customer_count FROM offers"""


def cross_sell_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each account, the high-margin categories its customer has never purchased."""
    return _load_analysis(spark, folder).gaps()


CROSS_SELL_GAPS_SQL = f"""
WITH {GAPS_CTES} SELECT customer_id, territory, category_id, category_name, avg_margin FROM gaps"""


def cross_sell_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return potential cross-sell revenue by territory and category."""
    return (
        _load_analysis(spark, folder)
        .value()
        .select(
            "territory",
            "category_id",
            col("category_name").alias("missing_category"),
            col("targets").alias("potential_customers"),
            "avg_margin",
            "potential_revenue",
        )
    )


CROSS_SELL_VALUE_SQL = f"""
WITH {GAPS_CTES}
SELECT territory, category_id, category_name AS missing_category, count(*) AS potential_customers,
       avg_margin, sum(2.5 * avg_margin) AS potential_revenue
FROM gaps GROUP BY ALL"""


def cross_sell_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unformatted cross-sell report metrics, including the priority threshold."""
    return (
        _load_analysis(spark, folder)
        .rollup()
        .withColumn("revenue", col("revenue").cast("double"))
    )


CROSS_SELL_ROLLUP_SQL = f"""
WITH {GAPS_CTES}, {build_priority_ctes()}
SELECT territory, targets, opportunities, revenue::DOUBLE AS revenue, cut AS threshold,
       opportunity_priority
FROM priorities"""

_PRIORITY_REPORT_SELECT = f"""
SELECT territory, targets AS total_cross_sell_targets, opportunities AS number_of_opportunities,
       {format_currency_expr("revenue")} AS total_potential_revenue, opportunity_priority
FROM priorities
ORDER BY targets DESC, territory"""


def cross_sell_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report ranking territories by their number of high-margin cross-sell gaps."""
    return reports.cross_sell_priority(SalesTables.from_folder(spark, folder))


CROSS_SELL_PRIORITY_SQL = (
    f"WITH {GAPS_CTES}, {build_priority_ctes()} {_PRIORITY_REPORT_SELECT}"
)


def cross_sell_priority_category_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cross-sell report with its threshold computed at territory-category grain."""
    tables = SalesTables.from_folder(spark, folder)
    return reports.cross_sell_priority(tables, threshold_grain="territory_category")


CROSS_SELL_PRIORITY_CATEGORY_CUTS_SQL = f"WITH {GAPS_CTES}, {build_priority_ctes('territory, category_id')} {_PRIORITY_REPORT_SELECT}"


def cross_sell_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers a cross-sell campaign would target in each territory."""
    return _load_analysis(spark, folder).reach()


CROSS_SELL_REACH_SQL = f"""
WITH {GAPS_CTES},
counted AS (
    SELECT customer_id, territory, count(category_id) AS n
    FROM accounts LEFT JOIN gaps USING (customer_id, territory) GROUP BY ALL)
SELECT territory, count(*) AS customer_count, count(*) FILTER (n > 0) AS target_customers,
       count(*) FILTER (n > 0 AND n = (SELECT count(*) FROM offers)) AS untouched_customers,
       sum(n)::BIGINT AS gap_count, target_customers / customer_count AS target_share
FROM counted GROUP BY territory"""


def cross_sell_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return potential cross-sell revenue by customer segment and category."""
    analysis = _load_analysis(spark, folder)
    account_segments_df = segments.assign_account_segments(analysis.tables, AS_OF)
    return analysis.value("customer_segment", account_segments_df).select(
        "customer_segment", "category_id", "targets", "potential_revenue"
    )


CROSS_SELL_BY_SEGMENT_SQL = f"""
WITH {GAPS_CTES}
SELECT customer_segment, category_id, count(*) AS targets,
       sum(2.5 * avg_margin) AS potential_revenue
FROM gaps JOIN segments USING (customer_id, territory) GROUP BY ALL"""


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return confidence and lift for each pair of categories purchased by the same customers."""
    return affinity.compute_category_affinity(SalesTables.from_folder(spark, folder))


_SHARED_BUYERS_CTES = """
buyers AS (SELECT *, count(*) OVER (PARTITION BY category_id) AS n FROM bought),
shared AS (
    SELECT a.category_id, b.category_id AS other_category_id, count(*) AS both_customers,
           a.n AS customer_count, b.n AS other_customer_count, count(*) / a.n AS confidence
    FROM buyers AS a JOIN buyers AS b USING (customer_id)
    WHERE a.category_id <> b.category_id GROUP BY a.category_id, b.category_id, a.n, b.n)"""

CATEGORY_AFFINITY_SQL = f"""
WITH {GAPS_CTES}, {_SHARED_BUYERS_CTES}
SELECT *, confidence * (SELECT count(DISTINCT customer_id) FROM bought) / other_customer_count
          AS lift
FROM shared"""


def next_best_category(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend one high-margin category per customer, with the prior category it is based on."""
    return affinity.recommend_next_best_category(SalesTables.from_folder(spark, folder))


NEXT_BEST_CATEGORY_SQL = f"""
WITH {GAPS_CTES}, {_SHARED_BUYERS_CTES},
choices AS (
    SELECT DISTINCT customer_id, gaps.category_id AS other_category_id, bought.category_id
    FROM gaps JOIN bought USING (customer_id))
SELECT customer_id, other_category_id AS category_id, choices.category_id AS because_category_id,
       coalesce(confidence, 0) AS confidence
FROM choices LEFT JOIN shared USING (category_id, other_category_id)
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY shared.confidence DESC NULLS LAST, other_category_id, choices.category_id) = 1"""
