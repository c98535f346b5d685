"""Budget allocation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesvane.functions import labels
from salesvane.functions.numbers import cast_money
from salesvane.plans import allocation, reports
from salesvane.queries.cross_sell import GAPS_CTES, build_priority_ctes
from salesvane.queries.period import AS_OF
from salesvane.queries.shared_sql import (
    format_currency_expr,
    label_lookup_expr,
    format_percent_expr,
    safe_divide_expr,
    rounded_divide_expr,
)
from salesvane.queries.territories import TERRITORY_FINANCIALS_CTE, build_scorecard_cte
from salesvane.sources.tables import SalesTables


def _build_allocation_ctes(cac_score_expr: str = "5 - cac_quartile") -> str:
    def quartile_expr(numerator: str, denominator: str) -> str:
        return f"ntile(4) OVER (ORDER BY {rounded_divide_expr(numerator, denominator, 14)} NULLS FIRST, territory_id)"

    tier_expr = " + ".join(
        [
            "1",
            *(
                f"(opportunity_score < {threshold})::INT"
                for threshold in labels.TIER_THRESHOLDS
            ),
        ]
    )
    return f"""{TERRITORY_FINANCIALS_CTE},
economics AS (
    SELECT *, {safe_divide_expr("cost_ytd", "customer_count")} AS cac,
           {safe_divide_expr("profit_ytd", "customer_count")} AS profit_per_customer,
           {safe_divide_expr("profit_ytd", "cost_ytd")} AS roi,
           {safe_divide_expr("sales_ytd", "sum(sales_ytd) OVER ()")} AS revenue_share,
           {quartile_expr("-cost_ytd", "customer_count")} AS cac_quartile,
           {quartile_expr("profit_ytd", "customer_count")} AS profit_quartile,
           {quartile_expr("profit_ytd", "cost_ytd")} AS roi_quartile,
           {quartile_expr("sales_ytd", "1")} AS revenue_quartile,
           {cac_score_expr} + profit_quartile + roi_quartile + revenue_quartile AS opportunity_score,
           opportunity_score * sales_ytd AS claim
    FROM stored JOIN (
        SELECT territory_id, count(DISTINCT customer_id) AS customer_count
        FROM sales_orders JOIN customers USING (customer_id) GROUP BY ALL) USING (territory_id)),
funding AS (
    SELECT *, {label_lookup_expr(tier_expr, labels.TIER_LABELS)} AS investment_tier,
           {rounded_divide_expr("claim", "sum(claim) OVER ()", 3)} AS weight,
           (weight * 10000000)::DECIMAL(38,4) AS funds,
           (funds * {rounded_divide_expr("profit_ytd", "cost_ytd", 4)})::DECIMAL(38,4) AS payback
    FROM economics)"""


def _load_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.allocate_territory_budget(SalesTables.from_folder(spark, folder))


def territory_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer acquisition cost (CAC), profit per customer and ROI for each territory."""
    economics_df = allocation.compute_unit_economics(
        SalesTables.from_folder(spark, folder)
    )
    metric_cols = ["profit_ytd", "customer_count", "cac", "profit_per_customer", "roi"]
    return economics_df.select("territory_id", "region", *metric_cols)


TERRITORY_UNIT_ECONOMICS_SQL = f"""
WITH {_build_allocation_ctes()}
SELECT territory_id, region, profit_ytd, customer_count, cac, profit_per_customer, roi
FROM economics"""


def opportunity_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics, quartiles and score that determine each territory's budget share."""
    return _load_allocation(spark, folder).select(
        "territory_id",
        "customer_count",
        "cac",
        "profit_per_customer",
        "roi",
        "revenue_share",
        "cac_quartile",
        "profit_quartile",
        "roi_quartile",
        "revenue_quartile",
        "opportunity_score",
    )


OPPORTUNITY_SCORE_SQL = f"""
WITH {_build_allocation_ctes()}
SELECT territory_id, customer_count, cac, profit_per_customer, roi, revenue_share,
       cac_quartile, profit_quartile, roi_quartile, revenue_quartile, opportunity_score
FROM economics"""


def investment_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's investment tier, based on its opportunity score."""
    return _load_allocation(spark, folder).select(
        "territory_id", "region", "opportunity_score", "investment_tier"
    )


INVESTMENT_TIERS_SQL = f"""
WITH {_build_allocation_ctes()}
SELECT territory_id, region, opportunity_score, investment_tier FROM funding"""


def allocation_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's allocation weight, with its revenue share for comparison."""
    return _load_allocation(spark, folder).select(
        "territory_id",
        "opportunity_score",
        "revenue_share",
        col("allocation_weight").cast("double"),
    )


ALLOCATION_WEIGHTS_SQL = f"""
WITH {_build_allocation_ctes()}
SELECT territory_id, opportunity_score, revenue_share, weight::DOUBLE AS allocation_weight
FROM funding"""


def projected_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's allocation and projected return at current ROI, unformatted."""
    return _load_allocation(spark, folder).select(
        "territory_id",
        "roi",
        cast_money("dollar_allocation").alias("dollar_allocation"),
        cast_money("projected_return").alias("projected_return"),
    )


PROJECTED_RETURN_SQL = f"""
WITH {_build_allocation_ctes()}
SELECT territory_id, roi, funds AS dollar_allocation, payback AS projected_return FROM funding"""

_ALLOCATION_REPORT_SELECT = f"""
SELECT region, investment_tier, {format_currency_expr("sales_ytd")} AS current_revenue,
       {format_currency_expr("cost_ytd", "customer_count")} AS customer_acquisition_cost,
       {format_currency_expr("profit_ytd", "customer_count")} AS profit_per_customer,
       {format_percent_expr("profit_ytd", "cost_ytd")} AS current_roi,
       {format_percent_expr("weight")} AS recommended_allocation, {format_currency_expr("funds")} AS dollar_allocation,
       {format_currency_expr("payback")} AS projected_return
FROM funding
ORDER BY opportunity_score DESC, territory_id"""


def budget_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Report: an expansion budget split among territories, with each one's projected return."""
    return reports.budget_allocation(SalesTables.from_folder(spark, folder))


BUDGET_ALLOCATION_SQL = f"WITH {_build_allocation_ctes()} {_ALLOCATION_REPORT_SELECT}"


def budget_allocation_low_cac(spark: SparkSession, folder: str) -> DataFrame:
    """Build the budget report, favouring territories with a low customer acquisition cost."""
    return reports.budget_allocation(
        SalesTables.from_folder(spark, folder), reward_low_cac=True
    )


BUDGET_ALLOCATION_LOW_CAC_SQL = (
    f"WITH {_build_allocation_ctes('cac_quartile')} {_ALLOCATION_REPORT_SELECT}"
)


def tier_budget_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate budget and return by tier, to check against the shares in the tier labels."""
    return allocation.summarize_tiers(_load_allocation(spark, folder))


TIER_BUDGET_SUMMARY_SQL = f"""
WITH {_build_allocation_ctes()}
SELECT investment_tier, count(*) AS territory_count, sum(weight)::DOUBLE AS budget_share,
       sum(funds) AS dollar_allocation, sum(payback) AS projected_return
FROM funding GROUP BY ALL"""


def budget_allocation_tier_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate the budget by the share in each tier's label, with no rounding remainder."""
    return allocation.allocate_by_tier_shares(SalesTables.from_folder(spark, folder))


BUDGET_ALLOCATION_TIER_SHARES_SQL = f"""
WITH {_build_allocation_ctes()},
shared_out AS (
    SELECT territory_id, region, investment_tier,
           regexp_extract(investment_tier, '([0-9]+)%', 1)::INT
           * {rounded_divide_expr("claim", "sum(claim) OVER (PARTITION BY investment_tier)", 12)}
           * 1000000 AS points
    FROM funding WHERE claim > 0),
running AS (
    SELECT *, {rounded_divide_expr("10000000 * sum(points) OVER by_id", "sum(points) OVER ()", 2)} AS spent
    FROM shared_out WINDOW by_id AS (ORDER BY territory_id))
SELECT territory_id, region, investment_tier,
       (spent - lag(spent, 1, 0) OVER (ORDER BY territory_id))::DECIMAL(38,4) AS dollar_allocation
FROM running"""


def territory_expansion_brief(spark: SparkSession, folder: str) -> DataFrame:
    """Join key results from five reports into an investment summary for each territory."""
    return reports.build_expansion_brief(SalesTables.from_folder(spark, folder), AS_OF)


TERRITORY_EXPANSION_BRIEF_SQL = f"""
WITH {_build_allocation_ctes()}, {build_scorecard_cte()}, {GAPS_CTES}, {build_priority_ctes()}
SELECT t.territory_id, t.region,
       {label_lookup_expr("growth_quartile", labels.QUARTILE_LABELS)} AS yoy_growth_ranking,
       composite_score AS opportunity_score_0to100, strategic_recommendation, investment_tier,
       {format_currency_expr("funds")} AS dollar_allocation, opportunity_priority,
       (SELECT count(*) FROM segments
        WHERE segments.territory = t.region AND customer_segment = '{labels.CHAMPIONS}')
           AS champions
FROM stored_quartiles AS t LEFT JOIN scorecard USING (territory_id)
LEFT JOIN funding USING (territory_id) LEFT JOIN priorities ON priorities.territory = t.region"""


def capped_customer_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate a marketing budget by customer revenue, capped so top customers cannot dominate."""
    return allocation.allocate_capped_customer_budget(
        SalesTables.from_folder(spark, folder)
    )


CAPPED_CUSTOMER_BUDGET_SQL = """
WITH RECURSIVE paying AS (
    SELECT *, 50000000 / count(*) OVER () AS cap FROM (
        SELECT customer_id, sum(total_due) AS revenue
        FROM sales_orders JOIN customers USING (customer_id) GROUP BY ALL HAVING revenue > 0)),
passes(step, rate) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (10000000 - sum(if(rate * revenue > cap, cap, 0)))
               / sum(if(rate * revenue > cap, 0, revenue))::DOUBLE
        FROM paying)
    FROM passes WHERE step < 60)
SELECT customer_id, revenue, least(cap, revenue * (SELECT max(rate) FROM passes)) AS allocation
FROM paying"""
