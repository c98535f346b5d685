"""Product revenue trends and revenue/growth quadrant classification."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    make_ym_interval,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from salesvane.functions import labels
from salesvane.functions.dates import calendar_year, month_index, month_start
from salesvane.functions.numbers import (
    Number,
    growth,
    cast_money,
    sum_money,
    null_to_zero,
    ratio,
    rounded_ratio,
)
from salesvane.functions.text import PERCENT_PLACES, parse_percent, percent_text
from salesvane.operators.growth import (
    classify_growth_quadrants,
    growth_summary,
    growth_years,
)
from salesvane.operators.ranking import numbered
from salesvane.plans.relations import (
    filter_known_territories,
    sold_lines,
    join_catalogue,
    join_category,
    with_orders,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

ThresholdGrain = Literal["product", "product_year"]


def unit_margin() -> Column:
    """Return the margin per unit: list price minus standard cost."""
    return col("list_price") - col("standard_cost")


def compute_formatted_roi(tables: SalesTables) -> DataFrame:
    """Format each product's ROI as a percentage string, parse it back and multiply it by cost."""
    return_on_cost = rounded_ratio(unit_margin(), "standard_cost", PERCENT_PLACES)
    return (
        tables.products.withColumn("roi_text", percent_text(return_on_cost))
        .withColumn("roi", parse_percent("roi_text"))
        .select(
            "product_id",
            "roi_text",
            col("roi").cast("double"),
            (col("standard_cost") * col("roi").cast("double")).alias(
                "projected_return"
            ),
        )
    )


def compute_product_annual_revenue(tables: SalesTables) -> DataFrame:
    """Compute line count and revenue per categorised product and year, with catalogue columns."""
    annual_revenue = (
        sold_lines(tables)
        .groupBy("product_id", calendar_year("order_date").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            sum_money("line_total").alias("annual_revenue"),
        )
    )
    return join_catalogue(annual_revenue, tables)


def compute_product_annual_growth(tables: SalesTables) -> DataFrame:
    """Compute each product's revenue and growth for every year that has a growth rate."""
    return growth_years(compute_product_annual_revenue(tables), "product_id")


def assign_product_quadrants(
    tables: SalesTables, p: Number = 0.75, threshold_grain: ThresholdGrain = "product"
) -> DataFrame:
    """Assign each product a quadrant based on its mean revenue and growth.

    Thresholds are percentile ``p`` of the per-product means or, with ``"product_year"``, of the
    underlying yearly values. Products sold in only one year have no growth rate and are excluded.
    """
    if threshold_grain not in ("product", "product_year"):
        raise ValueError(
            f"threshold_grain is 'product' or 'product_year', not {threshold_grain!r}"
        )
    annual_growth = compute_product_annual_growth(tables)
    if threshold_grain == "product":
        return classify_growth_quadrants(
            growth_summary(annual_growth, "product_id"), "product_id", p
        )
    annual_growth = stage(annual_growth)
    return classify_growth_quadrants(
        growth_summary(annual_growth, "product_id"),
        "product_id",
        p,
        cut_years=annual_growth,
    )


def assign_subcategory_quadrants(tables: SalesTables, p: Number = 0.75) -> DataFrame:
    """Assign each subcategory a revenue/growth quadrant and add its category name."""
    key = "subcategory_id"
    annual_revenue = (
        compute_product_annual_revenue(tables)
        .groupBy(key, "order_year")
        .agg(sum_money("annual_revenue").alias("annual_revenue"))
    )
    quadrants = classify_growth_quadrants(
        growth_summary(growth_years(annual_revenue, key), key), key, p
    )
    return join_category(quadrants, tables)


def compute_territory_product_mix(tables: SalesTables, p: Number = 0.75) -> DataFrame:
    """Compute line revenue and product count per territory and product quadrant."""
    # Grouping sets give both totals in one pass: by year to classify, by territory to report.
    product, year, territory = map(col, ["product_id", "order_year", "territory_id"])
    totals = (
        with_orders(tables.order_lines, tables)
        .withColumn("order_year", calendar_year("order_date"))
        .groupingSets([[product, year], [product, territory]], product, year, territory)
        .agg(sum_money("line_total").alias("amount"))
    )
    totals = stage(join_catalogue(totals, tables).select(*totals.columns))
    annual_revenue = totals.filter(year.isNotNull()).withColumnRenamed(
        "amount", "annual_revenue"
    )
    summary = growth_summary(growth_years(annual_revenue, "product_id"), "product_id")
    quadrants = classify_growth_quadrants(summary, "product_id", p).select(
        "product_id", "classification"
    )
    classification = coalesce("classification", lit(labels.UNCLASSIFIED))
    product_mix = (
        filter_known_territories(totals, tables)
        .join(quadrants, "product_id", "left")
        .groupBy("territory_id", classification.alias("product_classification"))
        .agg(count("*").alias("product_count"), sum_money("amount").alias("revenue"))
    )
    territory_revenue = F.sum("revenue").over(Window.partitionBy("territory_id"))
    return product_mix.withColumn("revenue_share", ratio("revenue", territory_revenue))


def product_revenue(tables: SalesTables) -> DataFrame:
    """Sum line revenue for each product with lines, including lines with no matching order."""
    totals = tables.order_lines.groupBy("product_id").agg(
        sum_money("line_total").alias("revenue")
    )
    return totals.join(tables.products, "product_id", "left_semi")


def compute_product_revenue_share(tables: SalesTables) -> DataFrame:
    """Rank products by revenue and add their individual and cumulative shares of the total."""
    ranked = numbered(
        product_revenue(tables), [-col("revenue"), "product_id"], running="revenue"
    )
    return ranked.select(
        "product_id",
        "revenue",
        col("position").alias("revenue_rank"),
        ratio("revenue", "running_total").alias("revenue_share"),
        ratio("running", "running_total").alias("cumulative_share"),
    )


def compute_product_monthly_revenue(tables: SalesTables) -> DataFrame:
    """Sum line revenue per categorised product and month with sales, adding catalogue columns."""
    monthly_revenue = (
        with_orders(tables.order_lines, tables)
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("line_total").alias("revenue"))
    )
    return join_catalogue(monthly_revenue, tables)


def fit_product_revenue_trend(tables: SalesTables, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each product's monthly revenue, from its first to last sale.

    Months without sales count as zero revenue. They contribute nothing to the regression sums,
    so no rows are generated for them.
    """
    month = month_index("order_month")
    regression_stats = (
        compute_product_monthly_revenue(tables)
        .groupBy("product_id")
        .agg(
            (F.max(month) - F.min(month) + 1).alias("month_count"),
            count("*").alias("sold_months"),
            F.sum("revenue").alias("total"),
            var_pop("revenue").alias("sold_variance"),
            (F.min("revenue") == F.max("revenue")).alias("sold_evenly"),
            # 2 * sum(revenue * (month - midpoint month)), computed exactly.
            (
                F.sum(col("revenue") * month) * 2
                - F.sum("revenue") * (F.min(month) + F.max(month))
            ).alias("tilt"),
        )
        .filter(col("month_count") >= max(min_months, 2))
    )
    n, n_sold, total, twice_sxy = map(
        col, ["month_count", "sold_months", "total", "tilt"]
    )
    slope = ratio(twice_sxy * 6, n * (n * n - 1))
    total_sum_of_squares = n_sold * col("sold_variance") + F.pow(total, 2) * (
        n - n_sold
    ) / (n * n_sold)
    is_constant = col("sold_evenly") & ((n_sold == n) | (total == 0))
    return regression_stats.select(
        "product_id",
        "month_count",
        slope.alias("slope"),
        ratio(total * (n + 1) - twice_sxy * 3, n * (n + 1)).alias("intercept"),
        when(
            ~is_constant, try_divide(slope * twice_sxy / 2, total_sum_of_squares)
        ).alias("r_squared"),
    )


def compute_category_monthly_growth(tables: SalesTables) -> DataFrame:
    """Compute each category's revenue and year-over-year growth for every month."""
    monthly_revenue = (
        compute_product_monthly_revenue(tables)
        .groupBy("category_id", "order_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # Collapse to one row per category, with at most one map entry per calendar month.
    series = monthly_revenue.groupBy("category_id").agg(
        map_from_entries(collect_list(struct("order_month", "revenue"))).alias(
            "by_month"
        ),
        F.min("order_month").alias("first_month"),
        F.max("order_month").alias("last_month"),
    )
    global_window = Window.partitionBy()
    all_months = sequence(
        F.min("first_month").over(global_window),
        F.max("last_month").over(global_window),
        make_ym_interval(months=lit(1)),
    )
    zero_filled = (
        series.withColumn("all_months", all_months)
        .withColumn("order_month", explode("all_months"))
        .select(
            "category_id",
            "order_month",
            cast_money(null_to_zero(try_element_at("by_month", "order_month"))).alias(
                "revenue"
            ),
        )
    )
    category_window = Window.partitionBy("category_id").orderBy("order_month")
    return zero_filled.withColumn(
        "revenue_year_before", lag("revenue", 12).over(category_window)
    ).withColumns(
        {
            "yoy_growth": growth("revenue", "revenue_year_before"),
            "trailing_revenue": cast_money(
                F.sum("revenue").over(category_window.rowsBetween(-11, 0))
            ),
        }
    )
