"""Territory comparisons: growth, profit, the scorecard and demand patterns.

Fact tables are aggregated to one row per territory before ranking, so the unpartitioned windows
here process no more rows than the territory lookup table has.
"""

from collections.abc import Mapping
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lag,
    min_by,
    posexplode,
    when,
)

from salesvane.functions import labels
from salesvane.functions.dates import calendar_year, is_in_date_range, shift_months
from salesvane.functions.numbers import (
    Number,
    exact,
    growth,
    cast_money,
    sum_money,
    null_to_zero,
    ratio,
)
from salesvane.functions.text import territory_label
from salesvane.operators.ranking import (
    numbered,
    add_window_buckets,
    add_window_rank_scores,
)
from salesvane.operators.shares import add_composite_score
from salesvane.plans.relations import (
    get_customer_lines,
    filter_known_customers,
    filter_known_territories,
    sold_product_lines,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

RevenueGrain = Literal["line", "order"]

# Maps each scorecard score column to its source metric.
SCORED_MEASURES = {
    "growth_score": "yoy_growth",
    "profit_score": "profit_ytd",
    "customer_score": "customer_count",
    "revenue_score": "total_revenue",
    "efficiency_score": "revenue_per_customer",
    "diversity_score": "product_diversity",
}

# The scorecard's default weights.
SCORECARD_WEIGHTS = {
    "growth_score": 0.30,
    "profit_score": 0.25,
    "customer_score": 0.20,
    "revenue_score": 0.15,
    "efficiency_score": 0.10,
}


def get_stored_metrics(tables: SalesTables) -> DataFrame:
    """Return territories with a ``region`` label, plus growth and profit from the stored totals."""
    return tables.territories.withColumns(
        {
            "region": territory_label(),
            "yoy_growth": growth("sales_ytd", "sales_last_year"),
            "profit_last_year": cast_money(
                col("sales_last_year") - col("cost_last_year")
            ),
            "profit_ytd": cast_money(col("sales_ytd") - col("cost_ytd")),
        }
    )


def add_quartiles(territories: DataFrame, **metrics: Column | str) -> DataFrame:
    """Add a quartile column per metric. Nulls rank lowest and ``territory_id`` breaks ties."""
    return add_window_buckets(territories, metrics, 4, ["territory_id"])


def territory_growth(tables: SalesTables) -> DataFrame:
    """Return the stored metrics with quartiles for growth, last year's profit and YTD profit."""
    return add_quartiles(
        get_stored_metrics(tables),
        growth_quartile="yoy_growth",
        profit_last_year_quartile="profit_last_year",
        profit_ytd_quartile="profit_ytd",
    )


def compute_territory_metrics(
    tables: SalesTables,
    revenue_grain: RevenueGrain = "line",
    with_diversity: bool = True,
) -> DataFrame:
    """Compute the six scorecard metrics for each territory.

    Only territories that sold a known product to a known customer are included.

    At the default ``"line"`` grain an order's total is counted once per line, so revenue is
    weighted by basket size and far exceeds the billed amount. ``"order"`` counts it once. Product
    diversity, the number of distinct products sold, is as expensive as the other five metrics
    combined and can be skipped with ``with_diversity=False``.
    """
    if revenue_grain not in ("line", "order"):
        raise ValueError(f"revenue_grain is 'line' or 'order', not {revenue_grain!r}")
    order_columns = ["order_id", "territory_id", "customer_id", "total_due"]
    lines = sold_product_lines(tables).select(*order_columns, "product_id")
    if with_diversity:
        lines = stage(lines)
    revenue_rows = (
        lines if revenue_grain == "line" else lines.select(*order_columns).distinct()
    )
    customer_revenue = revenue_rows.groupBy("territory_id", "customer_id").agg(
        F.sum("total_due").alias("revenue")
    )
    sales = (
        filter_known_customers(customer_revenue, tables)
        .groupBy("territory_id")
        .agg(
            count("*").alias("customer_count"),
            sum_money("revenue").alias("total_revenue"),
        )
    )
    if with_diversity:
        diversity = (
            get_customer_lines(lines, tables)
            .groupBy("territory_id")
            .agg(count_distinct("product_id").alias("product_diversity"))
        )
        sales = sales.join(diversity, "territory_id")
    return sales.join(get_stored_metrics(tables), "territory_id").withColumn(
        "revenue_per_customer", ratio("total_revenue", "customer_count")
    )


def compute_territory_scores(
    tables: SalesTables,
    weights: Mapping[str, Number] = SCORECARD_WEIGHTS,
    revenue_grain: RevenueGrain = "line",
    with_diversity: bool = False,
) -> DataFrame:
    """Compute the metrics, their 0-100 scores, the weighted composite and the recommended strategy.

    Product diversity is computed only if ``with_diversity`` is set or ``weights`` includes it.
    """
    if unknown_scores := set(weights) - set(SCORED_MEASURES):
        raise ValueError(
            f"no such scores: {sorted(unknown_scores)}; there are {list(SCORED_MEASURES)}"
        )
    with_diversity = with_diversity or "diversity_score" in weights
    metrics = compute_territory_metrics(tables, revenue_grain, with_diversity)
    measures = {
        score: name
        for score, name in SCORED_MEASURES.items()
        if name in metrics.columns
    }
    scores = add_window_rank_scores(metrics, measures)
    strategy = labels.recommend_strategy(
        growth=col("growth_score"),
        profit=col("profit_score"),
        customers=col("customer_score"),
        revenue=col("revenue_score"),
    )
    return add_composite_score(scores, weights).withColumn(
        "strategic_recommendation", strategy
    )


def compute_weight_sensitivity(
    tables: SalesTables, weights: Mapping[str, Number] = SCORECARD_WEIGHTS
) -> DataFrame:
    """Compute each territory's rank, and its rank range when one weight is zeroed or doubled."""
    weighted_scores = [col(score) * exact(weight) for score, weight in weights.items()]
    total = sum(weighted_scores)
    scenarios = array(
        total, *(total + term * sign for term in weighted_scores for sign in (-1, 1))
    )
    rank = (
        F.rank()
        .over(Window.partitionBy("scenario").orderBy(desc("score")))
        .cast("long")
    )
    return (
        compute_territory_scores(tables, weights)
        .select(
            "territory_id", "region", posexplode(scenarios).alias("scenario", "score")
        )
        .withColumn("rank", rank)
        .groupBy("territory_id", "region")
        .agg(
            min_by("rank", "scenario").alias("scorecard_rank"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
    )


def _ytd_period_filters(as_of: date) -> dict[str, Column]:
    """Return order date predicates for the current and prior year-to-date periods."""

    def is_in_ytd(end_date: date) -> Column:
        return is_in_date_range(
            "order_date", end_date.replace(month=1, day=1), end_date
        )

    return {
        "revenue_ytd": is_in_ytd(as_of),
        "revenue_prior": is_in_ytd(shift_months(as_of, -12)),
    }


def _aggregate_ytd_revenue(tables: SalesTables, as_of: date, *keys: str) -> DataFrame:
    """Sum billed ``revenue_ytd`` through ``as_of``, and ``revenue_prior`` for a year earlier."""
    period_filters = _ytd_period_filters(as_of)
    revenue_aggs = (
        null_to_zero(F.sum(when(in_period, col("total_due")))).alias(name)
        for name, in_period in period_filters.items()
    )
    orders = tables.sales_orders.filter(
        period_filters["revenue_ytd"] | period_filters["revenue_prior"]
    )
    return orders.groupBy(*keys).agg(*revenue_aggs)


def build_revenue_bridge(tables: SalesTables, as_of: date) -> DataFrame:
    """Break down each territory's change from prior to current YTD revenue by customer activity.

    A customer who ordered only in the current period is ``gained`` if they had no earlier orders
    in the territory, and ``returned`` otherwise. A customer who ordered only in the prior period
    is ``lost``. Those who ordered in both are ``grown`` or ``shrunk``. Credit notes count as orders.
    """
    current = col("revenue_ytd")
    prior = col("revenue_prior")
    is_new = F.year("first_order_date") == as_of.year
    drivers = {
        "gained": prior.isNull() & is_new,
        "returned": prior.isNull() & ~is_new,
        "lost": current.isNull(),
        "grown": current > prior,
        "shrunk": current < prior,
    }
    change = null_to_zero(current) - null_to_zero(prior)
    driver_aggs = (
        sum_money(when(c, change).otherwise(0)).alias(n) for n, c in drivers.items()
    )
    revenue_aggs = (
        F.sum(when(p, col("total_due"))).alias(n)
        for n, p in _ytd_period_filters(as_of).items()
    )
    return (
        filter_known_territories(tables.sales_orders, tables)
        .groupBy("territory_id", "customer_id")
        .agg(F.min("order_date").alias("first_order_date"), *revenue_aggs)
        .filter(current.isNotNull() | prior.isNotNull())
        .groupBy("territory_id")
        .agg(
            sum_money(null_to_zero(prior)).alias("revenue_prior"),
            *driver_aggs,
            sum_money(null_to_zero(current)).alias("revenue_ytd"),
        )
    )


def compute_like_for_like_growth(tables: SalesTables, as_of: date) -> DataFrame:
    """Compute growth in billed YTD revenue through ``as_of`` over the same period a year earlier.

    The stored totals compare a partial year with a full year, so both rankings are returned.
    """
    billed_revenue = _aggregate_ytd_revenue(tables, as_of, "territory_id")
    comparison = (
        tables.territories.join(billed_revenue, "territory_id", "left")
        .select(
            "territory_id",
            cast_money(null_to_zero("revenue_ytd")).alias("revenue_ytd"),
            cast_money(null_to_zero("revenue_prior")).alias("revenue_prior"),
            growth("sales_ytd", "sales_last_year").alias("stored_growth"),
        )
        .withColumn("growth", growth("revenue_ytd", "revenue_prior"))
    )
    return add_quartiles(
        comparison, growth_quartile="growth", stored_growth_quartile="stored_growth"
    ).select(
        "territory_id",
        "revenue_ytd",
        "revenue_prior",
        "growth",
        "growth_quartile",
        "stored_growth",
        "stored_growth_quartile",
    )


def compute_territory_saturation(tables: SalesTables) -> DataFrame:
    """Count new, retained, returning and lost customers by territory and year.

    Also returns total revenue and the share of it that comes from new customers.
    """
    yearly_spend = (
        filter_known_territories(tables.sales_orders, tables)
        .groupBy(
            "customer_id",
            "territory_id",
            calendar_year("order_date").alias("order_year"),
        )
        .agg(F.sum("total_due").alias("spent"))
    )
    # Partitioning by customer alone reuses the shuffle of the customer join.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "territory_id", "order_year"
    )
    years_since_last_order = when(
        lag("territory_id").over(customer_window) == col("territory_id"),
        col("order_year") - lag("order_year").over(customer_window),
    )
    is_new = isnull("years_away")
    yearly_metrics = (
        filter_known_customers(yearly_spend, tables)
        .withColumn("years_away", years_since_last_order)
        .groupBy("territory_id", "order_year")
        .agg(
            count("*").alias("active_customers"),
            count_if(is_new).alias("new_customers"),
            count_if(col("years_away") == 1).alias("retained_customers"),
            count_if(col("years_away") > 1).alias("returning_customers"),
            sum_money("spent").alias("revenue"),
            null_to_zero(F.sum(when(is_new, col("spent")))).alias("new_revenue"),
        )
    )
    prior_year_window = (
        Window.partitionBy("territory_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    prior_year_customers = null_to_zero(
        F.sum("active_customers").over(prior_year_window)
    )
    return yearly_metrics.select(
        "territory_id",
        "order_year",
        "active_customers",
        "new_customers",
        "retained_customers",
        "returning_customers",
        (prior_year_customers - col("retained_customers")).alias("lost_customers"),
        "revenue",
        ratio("new_revenue", "revenue").alias("new_revenue_share"),
    )


def compute_revenue_concentration(tables: SalesTables) -> DataFrame:
    """Compute each territory's revenue concentration across customers with positive revenue.

    The metrics are the top-decile revenue share, the number of customers needed to reach 80% of
    revenue, and the Gini coefficient.
    """
    customer_spend = (
        filter_known_territories(tables.sales_orders, tables)
        .groupBy("territory_id", "customer_id")
        .agg(F.sum("total_due").alias("spent"))
        .filter(col("spent") > 0)
    )
    spent = col("spent")
    rank = col("position")
    customer_count = col("position_total")
    ranked_customers = numbered(
        filter_known_customers(customer_spend, tables),
        [-spent, "customer_id"],
        ["territory_id"],
        running=spent,
    )
    in_top_decile = (rank - 1) * 10 < customer_count
    in_top_80_percent_revenue = (col("running") - spent) * 5 < col("running_total") * 4
    totals = ranked_customers.groupBy("territory_id").agg(
        count("*").alias("customer_count"),
        sum_money(spent).alias("revenue"),
        F.sum(when(in_top_decile, spent)).alias("top_tenth"),
        count_if(in_top_80_percent_revenue).alias("customers_for_80_percent"),
        F.sum((customer_count + 1 - rank * 2) * spent).alias("spread"),
    )
    return totals.select(
        "territory_id",
        "customer_count",
        "revenue",
        ratio("top_tenth", "revenue").alias("top_tenth_share"),
        "customers_for_80_percent",
        ratio("spread", col("customer_count") * col("revenue")).alias("gini"),
    )


def reconcile_revenue_sources(tables: SalesTables, year: int) -> DataFrame:
    """Compare each territory's stored, billed and line-level revenue for ``year``."""
    basket_totals = tables.order_lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("line_total").alias("basket_total")
    )
    totals = (
        tables.sales_orders.filter(
            is_in_date_range("order_date", date(year, 1, 1), date(year, 12, 31))
        )
        .join(basket_totals, "order_id", "left")
        .groupBy("territory_id")
        .agg(
            count("*").alias("order_count"),
            count_if(isnull("line_count")).alias("orders_without_lines"),
            F.sum("total_due").alias("order_revenue"),
            F.sum("basket_total").alias("line_revenue"),
            F.sum(col("total_due") * col("line_count")).alias("per_line_revenue"),
        )
    )
    count_columns = ["order_count", "orders_without_lines"]
    amount_columns = ["order_revenue", "line_revenue", "per_line_revenue"]
    return tables.territories.join(totals, "territory_id", "left").select(
        "territory_id",
        "sales_ytd",
        *(null_to_zero(name).alias(name) for name in count_columns),
        *(cast_money(null_to_zero(name)).alias(name) for name in amount_columns),
        cast_money(col("sales_ytd") - null_to_zero("order_revenue")).alias(
            "stored_gap"
        ),
    )
