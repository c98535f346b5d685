"""Queries on customer value segments."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.functions import labels
from salesvane.plans import reports, segments
from salesvane.queries.period import AS_OF, PRIOR_YEAR_AS_OF
from salesvane.queries.shared_sql import (
    SEGMENTS_CTE,
    safe_divide_expr,
    rounded_divide_expr,
    build_segments_cte,
)
from salesvane.sources.tables import SalesTables


def _load_account_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.assign_account_segments(
        SalesTables.from_folder(spark, folder), AS_OF
    )


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact revenue, frequency and order value tertiles and recency in months per account."""
    return segments.compute_value_scores(SalesTables.from_folder(spark, folder), AS_OF)


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT customer_id, territory, r AS revenue_tertile, f AS frequency_tertile,
       ntile(3) OVER (ORDER BY {rounded_divide_expr("total_revenue", "order_count", 4)}, customer_id, territory)
           AS order_value_tertile,
       datediff('month', last_order_date, cut_off) AS months_since_last_order
FROM tertiles"""


def customer_segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's value segment, for use in campaign targeting."""
    return _load_account_segments(spark, folder).select(
        "customer_id", "territory", "customer_type", "customer_segment"
    )


CUSTOMER_SEGMENT_LABELS_SQL = f"""
WITH {SEGMENTS_CTE} SELECT customer_id, territory, customer_type, customer_segment FROM segments"""


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return unsorted account counts and mean tertiles by territory, customer type and segment."""
    return segments.summarize_segments(_load_account_segments(spark, folder))


SEGMENT_SUMMARY_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT territory, customer_type, customer_segment, count(*) AS customer_count,
       avg(r) AS avg_revenue_score, avg(f) AS avg_frequency_score
FROM segments GROUP BY ALL"""


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report of value segment sizes by territory and customer type."""
    return reports.customer_segments(SalesTables.from_folder(spark, folder), AS_OF)


CUSTOMER_SEGMENTS_SQL = f"""
SELECT territory, customer_type, customer_count, customer_segment,
       avg_revenue_score, avg_frequency_score
FROM ({SEGMENT_SUMMARY_SQL})
ORDER BY territory, customer_count DESC, customer_type, customer_segment"""


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's share of accounts and revenue."""
    return segments.compute_segment_revenue_share(_load_account_segments(spark, folder))


SEGMENT_REVENUE_SHARE_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT customer_segment, count(*) AS account_count, sum(total_revenue) AS revenue,
       count(*) / (SELECT count(*) FROM accounts) AS account_share,
       {safe_divide_expr("sum(total_revenue)", "(SELECT sum(total_due) FROM account_orders)")}
           AS revenue_share
FROM segments GROUP BY customer_segment"""


def win_back_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 at-risk customers by revenue in each territory, for win-back calls."""
    return segments.build_win_back_list(_load_account_segments(spark, folder))


WIN_BACK_LIST_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT territory,
       row_number() OVER (PARTITION BY territory ORDER BY total_revenue DESC, customer_id)
           AS call_rank,
       customer_id, total_revenue, last_order_date,
       sum(total_revenue) OVER (PARTITION BY territory) AS revenue_at_risk
FROM segments WHERE customer_segment = '{labels.AT_RISK}' QUALIFY call_rank <= 100"""


def lapsed_value_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue of all lapsed accounts, including champions, which reports never label at risk."""
    return segments.compute_lapsed_value(_load_account_segments(spark, folder), AS_OF)


LAPSED_VALUE_BY_SEGMENT_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT territory, customer_segment, count(*) AS account_count, sum(total_revenue) AS revenue
FROM segments WHERE datediff('month', last_order_date, cut_off) > 12 GROUP BY ALL"""


def segment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the prior year's segments against subsequent repeat purchase rate and revenue."""
    return segments.compute_segment_outcomes(
        SalesTables.from_folder(spark, folder), PRIOR_YEAR_AS_OF, AS_OF
    )


SEGMENT_OUTCOMES_SQL = f"""
WITH {build_segments_cte([PRIOR_YEAR_AS_OF], counted="order_date::DATE <= cut_off")},
since AS (
    SELECT customer_id, territory, sum(total_due) AS spent FROM account_orders
    WHERE order_date::DATE > '{PRIOR_YEAR_AS_OF}' AND order_date::DATE <= '{AS_OF}' GROUP BY ALL)
SELECT customer_segment, count(*) AS account_count, count(spent) / count(*) AS return_rate,
       avg(coalesce(spent, 0)) AS revenue_per_account
FROM segments LEFT JOIN since USING (customer_id, territory) GROUP BY ALL"""


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize account transitions between segments over the last twelve months."""
    return segments.compute_segment_migration(
        SalesTables.from_folder(spark, folder), PRIOR_YEAR_AS_OF, AS_OF
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {build_segments_cte([PRIOR_YEAR_AS_OF, AS_OF], counted="order_date::DATE <= cut_off")}
SELECT coalesce(earlier.customer_segment, '{labels.NEW}') AS from_segment,
       later.customer_segment AS to_segment, count(*) AS account_count,
       sum(later.total_revenue - coalesce(earlier.total_revenue, 0)) AS added_revenue
FROM (FROM segments WHERE cut_off = '{AS_OF}') AS later
LEFT JOIN (FROM segments WHERE cut_off = '{PRIOR_YEAR_AS_OF}') AS earlier USING (customer_id, territory)
GROUP BY ALL"""
