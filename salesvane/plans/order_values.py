"""Exact quartiles for the two largest tables: orders and order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from salesvane.functions.numbers import null_to_zero
from salesvane.operators.joins import add_scalar_columns
from salesvane.operators.percentiles import exact_percentiles
from salesvane.operators.ranking import add_quantile_buckets, add_quartile_labels
from salesvane.plans.relations import get_categorised_lines, with_orders
from salesvane.sources.staging import mark_materialized, stage
from salesvane.sources.tables import SalesTables


def assign_order_value_quartiles(tables: SalesTables) -> DataFrame:
    """Assign each order a value quartile, both overall and within its territory."""
    orders = mark_materialized(
        tables.sales_orders.select("order_id", "territory_id", "total_due")
    )
    # The second ranking's passes do not read the overall quartile, so they are plain scans too.
    overall = mark_materialized(
        add_quantile_buckets(orders, {"quartile": "total_due"}, 4, ["order_id"])
    )
    bucketed = add_quantile_buckets(
        overall, {"local": "total_due"}, 4, ["order_id"], by=["territory_id"]
    )
    return add_quartile_labels(bucketed, {"quartile_label": "quartile"}).select(
        *overall.columns,
        "quartile_label",
        when(isnotnull("territory_id"), col("local")).alias("territory_quartile"),
    )


def compute_line_total_percentiles(tables: SalesTables) -> DataFrame:
    """Compute the 25th and 75th percentiles of line total, per category and overall."""
    # Prices repeat, so pre-aggregating by distinct amount reduces the data before sorting.
    amount_counts = stage(
        with_orders(get_categorised_lines(tables), tables)
        .groupBy("category_id", "line_total")
        .agg(count("*").alias("lines"))
    )
    per_category = exact_percentiles(
        amount_counts,
        "line_total",
        {"p25": 0.25, "p75": 0.75},
        by=["category_id"],
        weight="lines",
    )
    overall = exact_percentiles(
        amount_counts,
        "line_total",
        {"overall_p25": 0.25, "overall_p75": 0.75},
        tiebreak=["category_id"],
        weight="lines",
    )
    is_top_quartile = col("line_total") >= col("overall_p75")
    line_counts = (
        add_scalar_columns(amount_counts, overall)
        .groupBy("category_id", *overall.columns)
        .agg(
            F.sum("lines").alias("line_count"),
            null_to_zero(F.sum(when(is_top_quartile, col("lines")))).alias("top_lines"),
        )
    )
    return line_counts.join(per_category, "category_id").select(
        "category_id", "line_count", "p25", "p75", *overall.columns, "top_lines"
    )
