"""Approximate aggregations that use fixed-size sketches to trade a small, known error for speed."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
)

from salesvane.functions.dates import calendar_year
from salesvane.functions.numbers import cast_money
from salesvane.operators.joins import add_scalar_columns
from salesvane.plans.customers import ACCOUNT_KEYS, account_metrics
from salesvane.plans.relations import (
    get_customer_orders,
    filter_known_territories,
    get_product_lines,
    with_orders,
)
from salesvane.plans.segments import SEGMENT_TERTILES
from salesvane.sources.schemas import MONEY_TYPE
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

# Each HyperLogLog (HLL) sketch has 2^14 registers: 8 KB, with a standard error of 0.8%.
SKETCH_LG_K = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Partial sketches are merged into this many buckets before the final single-task merge.
MERGE_BUCKETS = 256


def reach_sketches(tables: SalesTables) -> DataFrame:
    """Build customer and product HLL sketches and an exact line count per territory and year."""
    orders = filter_known_territories(get_customer_orders(tables), tables)
    return (
        with_orders(get_product_lines(tables), tables, orders)
        .groupBy("territory_id", calendar_year("order_date").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_LG_K).alias("customers"),
            hll_sketch_agg("product_id", SKETCH_LG_K).alias("products"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate yearly distinct customers and products, and customers to date, from the sketches."""
    cumulative_window = Window.partitionBy("territory_id").orderBy("order_year")
    customers_to_date = hll_union_agg("customers").over(cumulative_window)
    return sketches.select(
        "territory_id",
        "order_year",
        "line_count",
        _estimate_distinct_count(col("customers")).alias("customer_estimate"),
        _estimate_distinct_count(col("products")).alias("product_estimate"),
        _estimate_distinct_count(customers_to_date).alias("customer_estimate_to_date"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from the sketch's registers, independent of insertion order.

    A sketch also keeps an order-dependent running estimate, which the self-union discards.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_order_value_percentiles(tables: SalesTables) -> DataFrame:
    """Estimate order value quartiles per territory and year without sorting the orders."""
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    amount = cast_money("total_due")
    order_stats = (
        filter_known_territories(tables.sales_orders, tables)
        .groupBy("territory_id", calendar_year("order_date").alias("order_year"))
        .agg(
            count("*").alias("order_count"),
            F.min("total_due").alias("lowest"),
            F.max("total_due").alias("highest"),
            percentile_approx(
                amount, list(percentiles.values()), PERCENTILE_ACCURACY
            ).alias("found"),
        )
    )
    # Clamp to the group's range: the sketch stores doubles, so very large amounts can fall outside.
    quartiles = (
        least(greatest(col("found")[i], "lowest"), "highest")
        .cast(MONEY_TYPE)
        .alias(name)
        for i, name in enumerate(percentiles)
    )
    return order_stats.select("territory_id", "order_year", "order_count", *quartiles)


def estimate_customer_tertiles(tables: SalesTables) -> DataFrame:
    """Assign approximate revenue and frequency tertiles by value, so ties share a tertile."""
    accounts = stage(
        account_metrics(tables).select(*ACCOUNT_KEYS, *SEGMENT_TERTILES.values())
    )
    metrics = {
        name: col(source_col).cast("double")
        for name, source_col in SEGMENT_TERTILES.items()
    }
    thresholds = accounts.agg(
        *(
            percentile_approx(metric, [1 / 3, 2 / 3], PERCENTILE_ACCURACY).alias(name)
            for name, metric in metrics.items()
        )
    )
    tertiles = {
        name: sum((metric > col(name)[i]).cast("long") for i in (0, 1)) + 1
        for name, metric in metrics.items()
    }
    return add_scalar_columns(accounts, thresholds).withColumns(tertiles)


def estimate_best_sellers(tables: SalesTables, min_share: float = 0.001) -> DataFrame:
    """Find products on at least ``min_share`` of all lines, in one scan with no shuffle of lines.

    The estimation error is below ``min_share / 4`` and the reporting threshold is
    ``0.75 * min_share``. There are therefore no false negatives, and no product below
    ``min_share / 2`` is reported.
    """
    # The error of Spark's frequent-items sketch is at most 2.625 / max_tracked of the row count.
    max_tracked = math.ceil(11 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = tables.order_lines.groupBy(
        (spark_partition_id() % MERGE_BUCKETS).alias("lane")
    ).agg(
        count("*").alias("lines"),
        call_function("approx_top_k_accumulate", "product_id", lit(max_tracked)).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        call_function("approx_top_k_combine", "sketch", lit(max_tracked)).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    candidates = merged_sketch.select(
        inline(top_items).alias("product_id", "line_estimate"), "total_lines"
    )
    return candidates.filter(
        col("line_estimate") >= col("total_lines") * min_share * 0.75
    )
