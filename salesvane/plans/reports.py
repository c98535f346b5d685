"""Final reports: sorted and labelled, with currency amounts and ratios formatted as strings.

Every sort ends with a unique key of the report, so ties are broken deterministically.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from salesvane.functions import labels
from salesvane.functions.dates import calendar_year
from salesvane.functions.numbers import Number, null_to_zero
from salesvane.operators.ranking import numbered
from salesvane.operators.rendering import (
    format_currency,
    format_percent,
    format_percent_change,
    render_report,
)
from salesvane.plans import (
    allocation,
    cross_sell,
    customers,
    products,
    segments,
    territories,
)
from salesvane.plans.relations import join_catalogue
from salesvane.sources.tables import SalesTables


def territory_quartiles(tables: SalesTables) -> DataFrame:
    """Report each territory's growth and profit quartiles, highest growth quartile first."""
    return render_report(
        territories.territory_growth(tables),
        [desc("growth_quartile"), "territory_id"],
        region="region",
        yoy_growth_percent=format_percent_change("sales_ytd", "sales_last_year"),
        yoy_growth_ranking=labels.quartile_label("growth_quartile"),
        profit_margin_ytd=format_currency("profit_ytd"),
        profit_margin_ytd_ranking=labels.quartile_label("profit_ytd_quartile"),
    )


def product_growth_matrix(
    tables: SalesTables,
    p: Number = 0.75,
    threshold_grain: products.ThresholdGrain = "product",
) -> DataFrame:
    """Report each product's BCG matrix quadrant, sorted by category and descending revenue.

    The quadrants are stars, cash cows, question marks and dogs.
    """
    return render_report(
        join_catalogue(
            products.assign_product_quadrants(tables, p, threshold_grain), tables
        ),
        ["category_name", desc("avg_revenue"), "product_id"],
        product_category="category_name",
        product_name="product_name",
        average_revenue=format_currency("revenue_sum", per="growth_years"),
        average_growth_rate=format_percent("growth_sum", of="growth_years"),
        product_classification="classification",
    )


def customer_segments(
    tables: SalesTables,
    as_of: date | None = None,
    lapse_months: int = labels.LAPSE_MONTHS,
) -> DataFrame:
    """Report customer counts by territory, customer type and value segment."""
    return render_report(
        segments.summarize_segments(
            segments.assign_account_segments(tables, as_of, lapse_months)
        ),
        ["territory", desc("customer_count"), "customer_type", "customer_segment"],
        territory="territory",
        customer_type="customer_type",
        customer_count="customer_count",
        customer_segment="customer_segment",
        avg_revenue_score="avg_revenue_score",
        avg_frequency_score="avg_frequency_score",
    )


def cross_sell_priority(
    tables: SalesTables,
    min_margin: Number = cross_sell.MIN_MARGIN,
    multiplier: Number = cross_sell.REVENUE_MULTIPLIER,
    threshold_grain: cross_sell.ThresholdGrain = "territory",
) -> DataFrame:
    """Report territories in descending order of cross-sell target count.

    A target is a customer paired with a category they have not purchased from.
    """
    analysis = cross_sell.CrossSellAnalysis(tables, min_margin, multiplier)
    return render_report(
        analysis.rollup(threshold_grain=threshold_grain),
        [desc("targets"), "territory"],
        territory="territory",
        total_cross_sell_targets="targets",
        number_of_opportunities="opportunities",
        total_potential_revenue=format_currency("revenue"),
        opportunity_priority="opportunity_priority",
    )


def territory_scorecard(
    tables: SalesTables,
    weights: Mapping[str, Number] = territories.SCORECARD_WEIGHTS,
    revenue_grain: territories.RevenueGrain = "line",
) -> DataFrame:
    """Report each territory's 0-100 composite score and recommended strategy, highest score first.

    See ``territories.compute_territory_metrics`` for the meaning of ``revenue_grain``.
    """
    return render_report(
        territories.compute_territory_scores(tables, weights, revenue_grain),
        [desc("composite_score"), "territory_id"],
        region="region",
        opportunity_score_0to100="composite_score",
        strategic_recommendation="strategic_recommendation",
        yoy_growth=format_percent_change("sales_ytd", "sales_last_year"),
        avg_profit=format_currency("profit_ytd"),
        customer_count="customer_count",
        total_revenue=format_currency("total_revenue"),
    )


def budget_allocation(
    tables: SalesTables,
    budget: Number = allocation.DEFAULT_BUDGET,
    reward_low_cac: bool = False,
) -> DataFrame:
    """Report each territory's expansion budget share and projected return, highest score first.

    See ``allocation.opportunity_scores`` for how acquisition cost is scored.
    """
    return render_report(
        allocation.allocate_territory_budget(tables, budget, reward_low_cac),
        [desc("opportunity_score"), "territory_id"],
        region="region",
        investment_tier="investment_tier",
        current_revenue=format_currency("sales_ytd"),
        customer_acquisition_cost=format_currency("cost_ytd", per="customer_count"),
        profit_per_customer=format_currency("profit_ytd", per="customer_count"),
        current_roi=format_percent("profit_ytd", of="cost_ytd"),
        recommended_allocation=format_percent("allocation_weight"),
        dollar_allocation=format_currency("dollar_allocation"),
        projected_return=format_currency("projected_return"),
    )


def build_expansion_brief(
    tables: SalesTables,
    as_of: date | None = None,
    budget: Number = allocation.DEFAULT_BUDGET,
) -> DataFrame:
    """Combine the key results of the five territory-level reports into one row per territory.

    Segment and cross-sell results are joined on the territory label, so territories with the same
    label get the same values.
    """
    scores = territories.compute_territory_scores(tables).select(
        "territory_id", "composite_score", "strategic_recommendation"
    )
    allocations = allocation.allocate_territory_budget(tables, budget).select(
        "territory_id", "investment_tier", "dollar_allocation"
    )
    region = col("territory").alias("region")
    priorities = (
        cross_sell.CrossSellAnalysis(tables)
        .rollup()
        .select(region, "opportunity_priority")
    )
    champion_counts = (
        segments.assign_account_segments(tables, as_of)
        .filter(col("customer_segment") == labels.CHAMPIONS)
        .groupBy(region)
        .agg(count("*").alias("champions"))
    )
    territory_summary = (
        territories.territory_growth(tables)
        .join(scores, "territory_id", "left")
        .join(allocations, "territory_id", "left")
        .join(priorities, "region", "left")
        .join(champion_counts, "region", "left")
    )
    return render_report(
        territory_summary,
        [desc("composite_score"), "territory_id"],
        territory_id="territory_id",
        region="region",
        yoy_growth_ranking=labels.quartile_label("growth_quartile"),
        opportunity_score_0to100="composite_score",
        strategic_recommendation="strategic_recommendation",
        investment_tier="investment_tier",
        dollar_allocation=format_currency("dollar_allocation"),
        opportunity_priority="opportunity_priority",
        champions=null_to_zero("champions"),
    )


def build_account_listing(tables: SalesTables, year: int) -> DataFrame:
    """Report all accounts ranked by revenue, with year-over-year growth for ``year``."""

    def sum_revenue_for_year(order_year: int) -> Column:
        return null_to_zero(
            F.sum(when(calendar_year("order_date") == order_year, col("total_due")))
        )

    accounts = customers.aggregate_by_account(
        tables,
        count("*").alias("order_count"),
        F.sum("total_due").alias("revenue"),
        sum_revenue_for_year(year).alias("this_year"),
        sum_revenue_for_year(year - 1).alias("last_year"),
    )
    return render_report(
        numbered(accounts.drop("store_id"), [-col("revenue"), *customers.ACCOUNT_KEYS]),
        ["position"],
        line_number="position",
        customer_id="customer_id",
        territory="territory",
        total_revenue=format_currency("revenue"),
        avg_order_value=format_currency("revenue", per="order_count"),
        yoy_growth=format_percent_change("this_year", "last_year"),
    )
