"""RFM value segmentation of accounts by revenue tertile, frequency tertile and recency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from salesvane.functions import labels
from salesvane.functions.dates import calendar_months_between, is_on_or_before
from salesvane.functions.labels import LAPSE_MONTHS
from salesvane.functions.numbers import sum_money, null_to_zero, ratio
from salesvane.operators.ranking import add_quantile_buckets
from salesvane.plans.customers import (
    ACCOUNT_KEYS,
    account_metrics,
    aggregate_by_account,
    avg_order_value_for_ranking,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

# Maps each tertile column used for segmentation to its source metric.
SEGMENT_TERTILES = {
    "revenue_tertile": "total_revenue",
    "frequency_tertile": "order_count",
}

_METRIC_COLUMNS = ["order_count", "total_revenue", "last_order_date"]


def compute_value_scores(tables: SalesTables, as_of: date) -> DataFrame:
    """Compute each account's revenue, frequency and order value tertiles, and recency in months."""
    accounts = account_metrics(tables).select(
        *ACCOUNT_KEYS,
        *_METRIC_COLUMNS,
        avg_order_value_for_ranking().alias("order_value"),
    )
    tertiles = {**SEGMENT_TERTILES, "order_value_tertile": "order_value"}
    return add_quantile_buckets(accounts, tertiles, 3, ACCOUNT_KEYS).select(
        *ACCOUNT_KEYS,
        *tertiles,
        calendar_months_between("last_order_date", as_of).alias(
            "months_since_last_order"
        ),
    )


def _add_segment(
    accounts: DataFrame, as_of: date | Column, lapse_months: int, by: Sequence[str] = ()
) -> DataFrame:
    segment = labels.classify_value_segment(
        col("revenue_tertile"),
        col("frequency_tertile"),
        lapsed=calendar_months_between("last_order_date", as_of) > lapse_months,
    )
    bucketed_accounts = add_quantile_buckets(
        accounts, SEGMENT_TERTILES, 3, ACCOUNT_KEYS, by
    )
    return bucketed_accounts.withColumn("customer_segment", segment)


def assign_account_segments(
    tables: SalesTables, as_of: date | None = None, lapse_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Return each account's metrics, revenue and frequency tertiles, and ``customer_segment``.

    All orders are included. ``as_of`` (default: today) is only the reference date for recency.
    """
    accounts = account_metrics(tables).select(
        *ACCOUNT_KEYS, "customer_type", *_METRIC_COLUMNS
    )
    return _add_segment(accounts, as_of or date.today(), lapse_months)


def _metrics_as_of_agg(day: date) -> Column:
    """Build a struct that aggregates an account's metrics over orders on or before ``day``."""
    is_included = is_on_or_before("order_date", day)
    return struct(
        lit(day).alias("cut_off"),
        count_if(is_included).alias("order_count"),
        sum_money(when(is_included, col("total_due"))).alias("total_revenue"),
        F.max(when(is_included, col("order_date"))).alias("last_order_date"),
    )


def build_segment_snapshots(
    tables: SalesTables, cut_offs: Sequence[date], lapse_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Return one row per account and ``cut_off``, segmented on the orders on or before that date.

    The orders are read and shuffled once, regardless of the number of cut-offs.
    """
    orders = tables.sales_orders.filter(is_on_or_before("order_date", max(cut_offs)))
    snapshot_metrics = array(*map(_metrics_as_of_agg, sorted(set(cut_offs)))).alias(
        "figures"
    )
    accounts = (
        aggregate_by_account(tables.replacing(sales_orders=orders), snapshot_metrics)
        .select(*ACCOUNT_KEYS, inline("figures"))
        .filter(col("order_count") > 0)
    )
    return _add_segment(accounts, col("cut_off"), lapse_months, by=["cut_off"])


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Compute account counts and mean tertiles by territory, customer type and segment."""
    return segments.groupBy("territory", "customer_type", "customer_segment").agg(
        count("*").alias("customer_count"),
        avg("revenue_tertile").alias("avg_revenue_score"),
        avg("frequency_tertile").alias("avg_frequency_score"),
    )


def compute_segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Compute each segment's account count and revenue, and its share of both totals."""
    totals = segments.groupBy("customer_segment").agg(
        count("*").alias("account_count"), sum_money("total_revenue").alias("revenue")
    )
    global_window = (
        Window.partitionBy()
    )  # Safe unpartitioned: there are only six segments.
    return totals.withColumns(
        {
            "account_share": ratio(
                "account_count", F.sum("account_count").over(global_window)
            ),
            "revenue_share": ratio("revenue", F.sum("revenue").over(global_window)),
        }
    )


def build_win_back_list(
    segments: DataFrame, calls_per_territory: int = 100
) -> DataFrame:
    """Return each territory's top at-risk accounts by revenue, with its total revenue at risk."""
    at_risk = stage(
        segments.filter(col("customer_segment") == labels.AT_RISK).select(
            *ACCOUNT_KEYS, *_METRIC_COLUMNS
        )
    )
    at_risk_totals = at_risk.groupBy("territory").agg(
        sum_money("total_revenue").alias("revenue_at_risk")
    )
    # Spark also applies a row_number filter before the shuffle, so each task emits only its local
    # top rows. A sum over the same window would disable that, so the totals are joined instead.
    rank_window = Window.partitionBy("territory").orderBy(
        desc("total_revenue"), "customer_id"
    )
    top_accounts = at_risk.withColumn(
        "call_rank", row_number().over(rank_window)
    ).filter(col("call_rank") <= calls_per_territory)
    return top_accounts.join(at_risk_totals, "territory").select(
        "territory",
        col("call_rank").cast("long"),
        "customer_id",
        "total_revenue",
        "last_order_date",
        "revenue_at_risk",
    )


def compute_lapsed_value(
    segments: DataFrame, as_of: date, lapse_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Compute the count and revenue of lapsed accounts by territory and segment.

    Only low-value accounts are labelled at risk, so most lapsed revenue falls in other segments.
    """
    return (
        segments.filter(
            calendar_months_between("last_order_date", as_of) > lapse_months
        )
        .groupBy("territory", "customer_segment")
        .agg(
            count("*").alias("account_count"),
            sum_money("total_revenue").alias("revenue"),
        )
    )


def compute_segment_outcomes(
    tables: SalesTables, start: date, end: date, lapse_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Compute the repurchase rate and revenue per account for each segment as of ``start``.

    Outcomes cover the orders placed after ``start`` and on or before ``end``.
    """
    in_outcome_period = ~is_on_or_before("order_date", start) & is_on_or_before(
        "order_date", end
    )
    accounts = aggregate_by_account(
        tables,
        _metrics_as_of_agg(start).alias("figures"),
        bool_or(in_outcome_period).alias("returned"),
        null_to_zero(F.sum(when(in_outcome_period, col("total_due")))).alias("spent"),
    )
    existing_accounts = accounts.select(
        *ACCOUNT_KEYS, "figures.*", "returned", "spent"
    ).filter("order_count > 0")
    return (
        _add_segment(existing_accounts, start, lapse_months)
        .groupBy("customer_segment")
        .agg(
            count("*").alias("account_count"),
            ratio(count_if("returned"), count("*")).alias("return_rate"),
            ratio(F.sum("spent"), count("*")).alias("revenue_per_account"),
        )
    )


def compute_segment_migration(
    tables: SalesTables, start: date, end: date, lapse_months: int = LAPSE_MONTHS
) -> DataFrame:
    """Compute account count and added revenue per segment transition from ``start`` to ``end``."""
    if start >= end:
        raise ValueError(
            f"the first cut-off, {start}, must lie before the second, {end}"
        )

    def value_as_of(day: date, value: Column) -> Column:
        return F.max(when(col("cut_off") == lit(day), value))

    segment = col("customer_segment")
    revenue = col("total_revenue")
    transitions = (
        build_segment_snapshots(tables, [start, end], lapse_months)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            coalesce(value_as_of(start, segment), lit(labels.NEW)).alias(
                "from_segment"
            ),
            value_as_of(end, segment).alias("to_segment"),
            (
                value_as_of(end, revenue) - null_to_zero(value_as_of(start, revenue))
            ).alias("added"),
        )
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("account_count"), sum_money("added").alias("added_revenue")
    )
