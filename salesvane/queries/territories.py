"""Territory comparison queries."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.functions import labels
from salesvane.plans import reports, territories
from salesvane.queries.period import AS_OF, PRIOR_YEAR_AS_OF
from salesvane.queries.shared_sql import (
    ACCOUNTS_CTE,
    TERRITORY_LABEL_EXPR,
    format_currency_expr,
    label_lookup_expr,
    format_percent_expr,
    safe_divide_expr,
    rank_score_expr,
    rounded_divide_expr,
)
from salesvane.sources.tables import SalesTables

_WEIGHTED_SCORE_TERMS = [
    f"{weight} * {score}" for score, weight in territories.SCORECARD_WEIGHTS.items()
]

TERRITORY_FINANCIALS_CTE = f"""
stored AS (
    SELECT *, {TERRITORY_LABEL_EXPR} AS region, sales_ytd - sales_last_year AS gain,
           {safe_divide_expr("gain", "sales_last_year")} AS yoy_growth,
           {rounded_divide_expr("gain", "sales_last_year", 14)} AS exact_growth,
           (sales_last_year - cost_last_year)::DECIMAL(38,4) AS profit_last_year,
           (sales_ytd - cost_ytd)::DECIMAL(38,4) AS profit_ytd
    FROM territories),
stored_quartiles AS (
    SELECT *, ntile(4) OVER (ORDER BY exact_growth NULLS FIRST, territory_id) AS growth_quartile,
           ntile(4) OVER (ORDER BY profit_last_year, territory_id) AS profit_last_year_quartile,
           ntile(4) OVER (ORDER BY profit_ytd, territory_id) AS profit_ytd_quartile
    FROM stored)"""


def build_scorecard_cte(distinct: str = "") -> str:
    """Build the ``measures``, ``scores`` and ``scorecard`` CTEs.

    Pass ``DISTINCT`` to count each order's amount once instead of once per order line.
    """
    return f"""
territory_lines AS (
    SELECT * FROM order_lines JOIN products USING (product_id)
    JOIN sales_orders USING (order_id) JOIN customers USING (customer_id)),
measures AS (
    SELECT *, {safe_divide_expr("total_revenue", "customer_count")} AS revenue_per_customer FROM stored
    JOIN (SELECT territory_id, count(DISTINCT customer_id) AS customer_count,
                 count(DISTINCT product_id) AS product_diversity
          FROM territory_lines GROUP BY ALL) USING (territory_id)
    JOIN (SELECT territory_id, sum(total_due) AS total_revenue
          FROM (SELECT {distinct} territory_id, order_id, total_due FROM territory_lines)
          GROUP BY ALL) USING (territory_id)),
scores AS (
    SELECT *, {rank_score_expr("exact_growth")} AS growth_score,
           {rank_score_expr("profit_ytd")} AS profit_score,
           {rank_score_expr("customer_count")} AS customer_score,
           {rank_score_expr("total_revenue")} AS revenue_score,
           {rank_score_expr("revenue_per_customer")} AS efficiency_score,
           {rank_score_expr("product_diversity")} AS diversity_score
    FROM measures),
scorecard AS (
    SELECT *,
        ({" + ".join(_WEIGHTED_SCORE_TERMS)})::DECIMAL(5,2) AS composite_score,
        CASE WHEN least(growth_score, profit_score) > 75 THEN '{labels.ACCELERATE}'
             WHEN growth_score > 75 AND profit_score < 50 THEN '{labels.IMPROVE_EFFICIENCY}'
             WHEN growth_score < 25 AND revenue_score > 75 THEN '{labels.DIVERSIFY}'
             ELSE if(customer_score < 50, '{labels.ACQUIRE_CUSTOMERS}', '{labels.BALANCED}')
        END AS strategic_recommendation
    FROM scores)"""


def territory_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report of each territory's growth and profit, with a quartile for each metric."""
    return reports.territory_quartiles(SalesTables.from_folder(spark, folder))


TERRITORY_QUARTILES_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}
SELECT region, {format_percent_expr("gain", "sales_last_year")} AS yoy_growth_percent,
       {label_lookup_expr("growth_quartile", labels.QUARTILE_LABELS)} AS yoy_growth_ranking,
       {format_currency_expr("profit_ytd")} AS profit_margin_ytd,
       {label_lookup_expr("profit_ytd_quartile", labels.QUARTILE_LABELS)} AS profit_margin_ytd_ranking
FROM stored_quartiles
ORDER BY growth_quartile DESC, territory_id"""


def territory_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unformatted metrics for the quartile report, including prior-year profit."""
    return territories.territory_growth(SalesTables.from_folder(spark, folder)).select(
        "territory_id",
        "region",
        "yoy_growth",
        "profit_last_year",
        "profit_ytd",
        "growth_quartile",
        "profit_last_year_quartile",
        "profit_ytd_quartile",
    )


TERRITORY_GROWTH_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}
SELECT territory_id, region, yoy_growth, profit_last_year, profit_ytd,
       growth_quartile, profit_last_year_quartile, profit_ytd_quartile
FROM stored_quartiles"""


def territory_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six raw scorecard metrics for each territory."""
    return territories.compute_territory_metrics(
        SalesTables.from_folder(spark, folder)
    ).select("territory_id", "region", *territories.SCORED_MEASURES.values())


TERRITORY_METRICS_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte()}
SELECT territory_id, region, yoy_growth, profit_ytd, customer_count, total_revenue,
       revenue_per_customer, product_diversity
FROM measures"""


def percent_rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's six metrics as percent-rank scores from 0 to 100."""
    tables = SalesTables.from_folder(spark, folder)
    scores_df = territories.compute_territory_scores(tables, with_diversity=True)
    return scores_df.select("territory_id", *territories.SCORED_MEASURES)


PERCENT_RANK_SCORES_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte()}
SELECT territory_id, growth_score, profit_score, customer_score, revenue_score,
       efficiency_score, diversity_score
FROM scores"""


def weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's weighted composite score and its five component scores."""
    scores_df = territories.compute_territory_scores(
        SalesTables.from_folder(spark, folder)
    )
    return scores_df.select(
        "territory_id", *territories.SCORECARD_WEIGHTS, "composite_score"
    )


WEIGHTED_SCORE_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte()}
SELECT territory_id, growth_score, profit_score, customer_score, revenue_score,
       efficiency_score, composite_score
FROM scorecard"""


def strategy_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's recommended strategy and the four scores that determine it."""
    return territories.compute_territory_scores(
        SalesTables.from_folder(spark, folder)
    ).select(
        "territory_id",
        "growth_score",
        "profit_score",
        "customer_score",
        "revenue_score",
        "strategic_recommendation",
    )


STRATEGY_RECOMMENDATION_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte()}
SELECT territory_id, growth_score, profit_score, customer_score, revenue_score,
       strategic_recommendation
FROM scorecard"""

_SCORECARD_REPORT_SELECT = f"""
SELECT region, composite_score AS opportunity_score_0to100, strategic_recommendation,
       {format_percent_expr("gain", "sales_last_year")} AS yoy_growth, {format_currency_expr("profit_ytd")} AS avg_profit,
       customer_count, {format_currency_expr("total_revenue")} AS total_revenue
FROM scorecard
ORDER BY composite_score DESC, territory_id"""


def territory_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scorecard report, with a 0-100 score and a strategy for each territory."""
    return reports.territory_scorecard(SalesTables.from_folder(spark, folder))


TERRITORY_SCORECARD_SQL = f"WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte()} {_SCORECARD_REPORT_SELECT}"


def territory_scorecard_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scorecard with billed revenue at order grain, counting each order once."""
    tables = SalesTables.from_folder(spark, folder)
    return reports.territory_scorecard(tables, revenue_grain="order")


TERRITORY_SCORECARD_ORDER_REVENUE_SQL = f"WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte('DISTINCT')} {_SCORECARD_REPORT_SELECT}"


def scorecard_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensitivity of each territory's scorecard rank to changes in the weights."""
    return territories.compute_weight_sensitivity(
        SalesTables.from_folder(spark, folder)
    )


SCORECARD_WEIGHT_SENSITIVITY_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE}, {build_scorecard_cte()},
varied AS (
    SELECT territory_id, region, unnest(range(-5, 6)) AS change,
           [{", ".join(_WEIGHTED_SCORE_TERMS)}] AS parts
    FROM scores),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY change
        ORDER BY list_sum(parts) + coalesce(sign(change) * parts[abs(change)], 0) DESC) AS place
    FROM varied)
SELECT territory_id, region, min(place) FILTER (change = 0) AS scorecard_rank,
       min(place) AS best_rank, max(place) AS worst_rank
FROM ranked GROUP BY ALL"""


def territory_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down territory growth by acquisition, reactivation, churn, expansion and contraction."""
    return territories.build_revenue_bridge(
        SalesTables.from_folder(spark, folder), AS_OF
    )


TERRITORY_REVENUE_BRIDGE_SQL = f"""
WITH spending AS (
    SELECT territory_id, customer_id, min(year(order_date)) = {AS_OF.year} AS is_new,
        sum(total_due) FILTER (order_date::DATE BETWEEN '{AS_OF.year}-01-01' AND '{AS_OF}') AS b,
        sum(total_due) FILTER (
            order_date::DATE BETWEEN '{PRIOR_YEAR_AS_OF.year}-01-01' AND '{PRIOR_YEAR_AS_OF}') AS a
    FROM sales_orders JOIN territories USING (territory_id) GROUP BY territory_id, customer_id)
SELECT territory_id, sum(coalesce(a, 0)) AS revenue_prior,
       sum(if(a IS NULL AND is_new, b, 0)) AS gained,
       sum(if(a IS NULL AND NOT is_new, b, 0)) AS returned, sum(if(b IS NULL, -a, 0)) AS lost,
       sum(if(b > a, b - a, 0)) AS grown, sum(if(b < a, b - a, 0)) AS shrunk,
       sum(coalesce(b, 0)) AS revenue_ytd
FROM spending WHERE coalesce(a, b) IS NOT NULL GROUP BY ALL"""


def territory_like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return YTD growth against the same prior-year period, alongside growth in stored totals."""
    return territories.compute_like_for_like_growth(
        SalesTables.from_folder(spark, folder), AS_OF
    )


TERRITORY_LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {TERRITORY_FINANCIALS_CTE},
billed AS (
    SELECT territory_id,
        coalesce(sum(total_due) FILTER (
            order_date::DATE BETWEEN '{AS_OF.year}-01-01' AND '{AS_OF}'), 0) AS revenue_ytd,
        coalesce(sum(total_due) FILTER (
            order_date::DATE BETWEEN '{PRIOR_YEAR_AS_OF.year}-01-01' AND '{PRIOR_YEAR_AS_OF}'), 0
        ) AS revenue_prior,
        {safe_divide_expr("revenue_ytd - revenue_prior", "revenue_prior")} AS growth
    FROM territories LEFT JOIN sales_orders USING (territory_id) GROUP BY territory_id)
SELECT billed.*, ntile(4) OVER (ORDER BY growth NULLS FIRST, territory_id) AS growth_quartile,
       yoy_growth AS stored_growth, stored_quartiles.growth_quartile AS stored_growth_quartile
FROM billed JOIN stored_quartiles USING (territory_id)"""


def territory_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly customer acquisition, retention and churn per territory.

    Low acquisition indicates a saturated market.
    """
    return territories.compute_territory_saturation(
        SalesTables.from_folder(spark, folder)
    )


TERRITORY_SATURATION_SQL = f"""
WITH {ACCOUNTS_CTE},
active AS (
    SELECT territory_id, customer_id, year(order_date) AS order_year, sum(total_due) AS spent
    FROM account_orders GROUP BY ALL),
histories AS (
    SELECT *, list(order_year) OVER (PARTITION BY territory_id, customer_id) AS years FROM active),
lost AS (
    SELECT territory_id, order_year + 1 AS order_year, count(*) AS leavers FROM histories
    WHERE NOT list_contains(years, histories.order_year + 1) GROUP BY ALL),
flagged AS (
    SELECT *, order_year = list_min(years) AS is_new, list_contains(years, order_year - 1) AS stayed
    FROM histories)
SELECT territory_id, order_year, count(*) AS active_customers,
       count(*) FILTER (is_new) AS new_customers, count(*) FILTER (stayed) AS retained_customers,
       count(*) FILTER (NOT is_new AND NOT stayed) AS returning_customers,
       coalesce(max(leavers), 0) AS lost_customers, sum(spent) AS revenue,
       {safe_divide_expr("sum(if(is_new, spent, 0))", "sum(spent)")} AS new_revenue_share
FROM flagged LEFT JOIN lost USING (territory_id, order_year) GROUP BY territory_id, order_year"""


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return how concentrated each territory's revenue is among its largest customers."""
    return territories.compute_revenue_concentration(
        SalesTables.from_folder(spark, folder)
    )


REVENUE_CONCENTRATION_SQL = f"""
WITH {ACCOUNTS_CTE},
sums AS (
    SELECT territory_id, customer_id, sum(total_due) AS x FROM account_orders
    GROUP BY ALL HAVING x > 0),
ranked AS (
    SELECT *, count(*) OVER whole AS n, sum(x) OVER whole AS total,
           row_number() OVER (whole ORDER BY x, customer_id) AS i,
           sum(x) OVER (whole ORDER BY x DESC, customer_id DESC) AS from_the_top
    FROM sums WINDOW whole AS (PARTITION BY territory_id))
SELECT territory_id, n AS customer_count, total AS revenue,
       {safe_divide_expr("sum(x) FILTER (n - i < ceil(n / 10))", "total")} AS top_tenth_share,
       min(n - i + 1) FILTER (from_the_top >= 0.8 * total) AS customers_for_80_percent,
       {safe_divide_expr("sum((2 * i - n - 1) * x)", "n * total")} AS gini
FROM ranked GROUP BY territory_id, n, total"""


def revenue_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored, billed and line revenue per territory to explain report discrepancies."""
    tables = SalesTables.from_folder(spark, folder)
    return territories.reconcile_revenue_sources(tables, AS_OF.year)


REVENUE_SOURCE_RECONCILIATION_SQL = f"""
WITH this_year AS (SELECT * FROM sales_orders WHERE year(order_date) = {AS_OF.year}),
billed AS (
    SELECT territory_id, count(*) AS orders, sum(total_due) AS due,
           count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_lines)) AS bare
    FROM this_year GROUP BY territory_id),
by_line AS (
    SELECT territory_id, sum(line_total) AS sold, sum(total_due) AS due_per_line
    FROM this_year JOIN order_lines USING (order_id) GROUP BY ALL)
SELECT territory_id, sales_ytd, coalesce(orders, 0) AS order_count,
       coalesce(bare, 0) AS orders_without_lines, coalesce(due, 0) AS order_revenue,
       coalesce(sold, 0) AS line_revenue, coalesce(due_per_line, 0) AS per_line_revenue,
       sales_ytd - order_revenue AS stored_gap
FROM territories LEFT JOIN billed USING (territory_id) LEFT JOIN by_line USING (territory_id)"""
