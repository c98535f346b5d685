"""Profit-maximising budget allocation under diminishing returns.

Sales are modelled as ``scale * cost ** elasticity * customers ** customer_elasticity``. A pooled
cost elasticity is fitted across all territories on both stored years, controlling for active
customers so that market size is not mistaken for effective spending. Each territory's elasticity
then blends the pooled estimate with its own year-over-year change.

Two years of observational data cannot establish causality, so treat the result as a starting point.
After the customer counts are aggregated, every step works on one or two rows per territory.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from salesvane.functions.dates import calendar_year, is_in_date_range
from salesvane.functions.numbers import Number, null_to_zero
from salesvane.functions.text import territory_label
from salesvane.operators.joins import add_scalar_columns
from salesvane.plans.allocation import DEFAULT_BUDGET
from salesvane.plans.relations import filter_known_customers
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

# The bounds keep returns positive and diminishing. The default applies when nothing can be fitted.
MIN_ELASTICITY = 0.05
DEFAULT_ELASTICITY = 0.5
MAX_ELASTICITY = 0.95

# Relative cost change at which a territory's own estimate and the pooled fit get equal weight.
INFORMATIVE_COST_CHANGE = 0.5

_BISECTION_STEPS = 100


def optimize_spend(
    tables: SalesTables,
    as_of: date,
    budget: Number = DEFAULT_BUDGET,
    max_increase: float = math.inf,
) -> DataFrame:
    """Return each territory's elasticity, budget allocation, and expected sales and profit.

    The full budget is allocated to maximise profit, unless ``max_increase`` limits it by capping
    each territory's relative cost growth. If a funded territory's ``marginal_return`` is below 1,
    its last dollar loses money and a smaller budget would be more profitable. A territory without
    positive sales, cost and customers this year has no response curve and is allocated nothing.

    Two columns indicate how reliable a row is. ``cost_multiple`` is the ratio of new to current
    cost, and shows how far the curve is extrapolated. ``fitted_elasticity`` is the raw estimate,
    which differs from ``elasticity`` only when clamped to keep returns positive and diminishing.
    """
    if budget <= 0:
        raise ValueError(f"the budget must be positive, not {budget}")
    curves = stage(_fit_response_curves(_build_observations(tables, as_of), as_of.year))
    allocations = equalize_marginal_returns(curves, budget, max_increase)
    sales, cost, elasticity = map(col, ["sales", "cost", "elasticity"])
    cost_multiple = 1 + col("allocation") / cost
    incremental_sales = null_to_zero(sales * (F.pow(cost_multiple, elasticity) - 1))
    return tables.territories.join(allocations, "territory_id", "left").select(
        "territory_id",
        territory_label().alias("region"),
        "elasticity",
        null_to_zero("allocation").alias("allocation"),
        incremental_sales.alias("expected_sales"),
        (incremental_sales - null_to_zero("allocation")).alias("expected_profit"),
        (elasticity * sales / cost * F.pow(cost_multiple, elasticity - 1)).alias(
            "marginal_return"
        ),
        cost_multiple.alias("cost_multiple"),
        "fitted_elasticity",
    )


def _build_observations(tables: SalesTables, as_of: date) -> DataFrame:
    """Return sales, cost and active customers per territory for the current and previous year."""
    buyers = (
        tables.sales_orders.filter(
            is_in_date_range("order_date", date(as_of.year - 1, 1, 1), as_of)
        )
        .select(
            "territory_id", calendar_year("order_date").alias("year"), "customer_id"
        )
        .distinct()
    )
    customer_counts = (
        filter_known_customers(buyers, tables)
        .groupBy("territory_id", "year")
        .agg(count("*").alias("customers"))
    )

    def select_for_year(metric: str) -> Column:
        this_year = when(col("year") == as_of.year, col(f"{metric}_ytd"))
        return (
            this_year.otherwise(col(f"{metric}_last_year")).cast("double").alias(metric)
        )

    return (
        customer_counts.join(tables.territories, "territory_id")
        .select(
            *customer_counts.columns, select_for_year("sales"), select_for_year("cost")
        )
        .filter((col("sales") > 0) & (col("cost") > 0))
    )


def _fit_response_curves(observations: DataFrame, year: int) -> DataFrame:
    """Return each territory's fitted ``elasticity``, with its ``sales`` and ``cost`` in ``year``."""

    def centre_log(metric: str) -> Column:
        # Subtract the per-year mean to cancel out the unequal lengths of the two years.
        return log(metric) - avg(log(metric)).over(Window.partitionBy("year"))

    centred = observations.withColumns(
        {
            "s": centre_log("sales"),
            "c": centre_log("cost"),
            "n": centre_log("customers"),
        }
    )

    def sum_product(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b)).over(Window.partitionBy())

    def yoy_change(metric: str) -> Column:
        previous = lag(metric).over(Window.partitionBy("territory_id").orderBy("year"))
        return null_to_zero(col(metric) - previous)

    # Least squares of s on c and n. A small ridge term keeps it solvable if either is constant.
    ridge = 1e-6
    cc = sum_product("c", "c") + ridge
    nn = sum_product("n", "n") + ridge
    cn = sum_product("c", "n")
    cs = sum_product("c", "s") + ridge * DEFAULT_ELASTICITY
    ns = sum_product("n", "s")
    pooled_elasticity = (cs * nn - ns * cn) / (cc * nn - cn * cn)
    customer_elasticity = (ns * cc - cs * cn) / (cc * nn - cn * cn)

    prior_weight = INFORMATIVE_COST_CHANGE**2
    local_term = yoy_change("c") * (
        yoy_change("s") - customer_elasticity * yoy_change("n")
    )
    blended = (pooled_elasticity * prior_weight + local_term) / (
        prior_weight + yoy_change("c") ** 2
    )
    elasticity = least(greatest(blended, lit(MIN_ELASTICITY)), lit(MAX_ELASTICITY))
    return (
        centred.withColumns({"elasticity": elasticity, "fitted_elasticity": blended})
        .filter(col("year") == year)
        .select("territory_id", "sales", "cost", "elasticity", "fitted_elasticity")
    )


def equalize_marginal_returns(
    curves: DataFrame, budget: Number, max_increase: float
) -> DataFrame:
    """Add the optimal ``allocation``, where funded curves below their cap share a marginal return.

    Total spend decreases as that return rises, so bisection finds the one that exhausts the budget.
    """

    def compute_spend(log_return: Column, curve: Column) -> Column:
        headroom = log(curve.elasticity * curve.sales / curve.cost) - log_return
        increase = expm1(greatest(headroom, lit(0.0)) / (1 - curve.elasticity))
        return curve.cost * least(increase, lit(float(max_increase)))

    def bisect_step(log_return: Column, step: Column) -> Column:
        spend = aggregate(
            "curves", lit(0.0), lambda acc, x: acc + compute_spend(log_return, x)
        )
        return log_return + signum(spend - float(budget)) * F.pow(2, 6 - step)

    curve = struct("sales", "cost", "elasticity")
    steps = sequence(lit(0), lit(_BISECTION_STEPS))
    solution = curves.agg(sort_array(collect_list(curve)).alias("curves")).select(
        aggregate(steps, lit(0.0), bisect_step).alias("log_return")
    )
    allocation = compute_spend(col("log_return"), curve)
    return add_scalar_columns(curves, solution).select(
        *curves.columns, allocation.alias("allocation")
    )
