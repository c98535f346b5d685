"""Budget allocation across territories or customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    element_at,
    lag,
    lit,
    map_from_arrays,
)

from salesvane.functions import labels
from salesvane.functions.numbers import (
    Number,
    exact,
    cast_money,
    sum_money,
    ratio,
    rounded_ratio,
)
from salesvane.functions.text import PERCENT_PLACES
from salesvane.operators.shares import allocate_capped_budget
from salesvane.plans.customers import compute_customer_totals
from salesvane.plans.relations import filter_known_customers
from salesvane.plans.territories import get_stored_metrics, add_quartiles
from salesvane.sources.tables import SalesTables

# Default budget, and the number of decimal places that allocation weights are rounded to.
DEFAULT_BUDGET = 10_000_000
WEIGHT_DECIMAL_PLACES = 3


def compute_unit_economics(tables: SalesTables) -> DataFrame:
    """Compute acquisition cost (``cac``), profit per customer and ROI per territory with orders."""
    territory_customers = tables.sales_orders.select(
        "territory_id", "customer_id"
    ).distinct()
    customer_counts = (
        filter_known_customers(territory_customers, tables)
        .groupBy("territory_id")
        .agg(count("*").alias("customer_count"))
    )
    return customer_counts.join(get_stored_metrics(tables), "territory_id").withColumns(
        {
            "cac": ratio("cost_ytd", "customer_count"),
            "profit_per_customer": ratio("profit_ytd", "customer_count"),
            "roi": ratio("profit_ytd", "cost_ytd"),
        }
    )


def opportunity_scores(economics: DataFrame, reward_low_cac: bool = False) -> DataFrame:
    """Add four quartile columns, ``opportunity_score`` (4 to 16) and ``revenue_share``.

    ``cac_quartile`` is 1 for the territories with the highest CAC. By default the score inverts
    that quartile, so high CAC scores highest; with ``reward_low_cac``, low CAC scores highest.
    """
    ranked = add_quartiles(
        economics,
        cac_quartile=desc("cac"),
        profit_quartile="profit_per_customer",
        roi_quartile="roi",
        revenue_quartile="sales_ytd",
    )
    cac_score = col("cac_quartile") if reward_low_cac else 5 - col("cac_quartile")
    other_scores = map(col, ["profit_quartile", "roi_quartile", "revenue_quartile"])
    return ranked.withColumns(
        {
            "opportunity_score": sum(other_scores, cac_score),
            "revenue_share": ratio(
                "sales_ytd", F.sum("sales_ytd").over(Window.partitionBy())
            ),
        }
    )


def allocation_weights(
    scored: DataFrame, places: int = WEIGHT_DECIMAL_PLACES
) -> DataFrame:
    """Add ``allocation_weight``, each territory's rounded share of score-weighted sales."""
    raw_weight = col("opportunity_score") * col("sales_ytd")
    total_weight = F.sum(raw_weight).over(Window.partitionBy())
    return scored.withColumn(
        "allocation_weight", rounded_ratio(raw_weight, total_weight, places)
    )


def projected_returns(
    weighted: DataFrame, budget: Number = DEFAULT_BUDGET
) -> DataFrame:
    """Add each territory's ``dollar_allocation`` and its ``projected_return`` at the current ROI.

    Both use the rounded weight and ROI shown in reports, so readers can reproduce the figures.
    As a result, the allocations may not sum exactly to the budget.
    """
    allocation = col("allocation_weight") * exact(budget)
    rounded_roi = rounded_ratio("profit_ytd", "cost_ytd", PERCENT_PLACES)
    return weighted.withColumns(
        {"dollar_allocation": allocation, "projected_return": allocation * rounded_roi}
    )


def allocate_territory_budget(
    tables: SalesTables,
    budget: Number = DEFAULT_BUDGET,
    reward_low_cac: bool = False,
    tier_thresholds: Sequence[int] = labels.TIER_THRESHOLDS,
) -> DataFrame:
    """Return each territory's tier and unformatted weight, allocation and projected return."""
    return (
        compute_unit_economics(tables)
        .transform(opportunity_scores, reward_low_cac)
        .withColumn(
            "investment_tier",
            labels.investment_tier("opportunity_score", tier_thresholds),
        )
        .transform(allocation_weights)
        .transform(projected_returns, budget)
    )


def summarize_tiers(allocation: DataFrame) -> DataFrame:
    """Sum actual allocations and projected returns per tier, to compare with its labelled share."""
    return allocation.groupBy("investment_tier").agg(
        count("*").alias("territory_count"),
        F.sum("allocation_weight").cast("double").alias("budget_share"),
        sum_money("dollar_allocation").alias("dollar_allocation"),
        sum_money("projected_return").alias("projected_return"),
    )


def allocate_by_tier_shares(
    tables: SalesTables, budget: Number = DEFAULT_BUDGET
) -> DataFrame:
    """Allocate each tier the share stated in its label, matching the total budget to the cent.

    Within a tier, allocations are proportional to score times sales. Territories without positive
    sales are excluded, and an empty tier's share is redistributed proportionally to the others.
    """
    raw_weight = col("opportunity_score") * col("sales_ytd")
    tier = col("investment_tier")
    tier_pct = element_at(
        map_from_arrays(
            lit(list(labels.TIER_LABELS)), lit(list(labels.TIER_PERCENTAGES))
        ),
        tier,
    )
    territory_pct = tier_pct * rounded_ratio(
        raw_weight, F.sum(raw_weight).over(Window.partitionBy(tier)), 12
    )
    # Round the running total and then take differences, so no cents are lost to rounding.
    id_window = Window.orderBy("territory_id")
    cumulative_allocation = rounded_ratio(
        F.sum("points").over(id_window) * exact(budget),
        F.sum("points").over(Window.partitionBy()),
        2,
    )
    return (
        allocate_territory_budget(tables, budget)
        .filter(raw_weight > 0)
        .withColumn("points", territory_pct)
        .withColumn("spent", cumulative_allocation)
        .select(
            "territory_id",
            "region",
            tier,
            cast_money(col("spent") - lag("spent", 1, 0).over(id_window)).alias(
                "dollar_allocation"
            ),
        )
    )


def allocate_capped_customer_budget(
    tables: SalesTables, budget: Number = DEFAULT_BUDGET, cap: Number = 5
) -> DataFrame:
    """Allocate the budget by customer revenue, capped at ``cap`` times an equal share."""
    paying_customers = (
        compute_customer_totals(tables)
        .select("customer_id", col("total_revenue").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    return allocate_capped_budget(
        paying_customers, "customer_id", "revenue", budget, cap
    )
