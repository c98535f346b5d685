"""Materialized annual product revenue, restated incrementally as orders change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, when

from salesvane.functions.dates import calendar_year
from salesvane.functions.numbers import cast_money, null_to_zero
from salesvane.jobs.order_ledger import OrderLedger
from salesvane.plans.products import compute_product_annual_revenue
from salesvane.plans.relations import join_catalogue, with_orders
from salesvane.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

PRODUCT_YEAR_KEY = ["product_id", "order_year"]
PRODUCT_REVENUE_SCHEMA = (
    "product_id long, order_year long, line_count long, annual_revenue decimal(38,4)"
)


def get_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the product-year table. ``line_count`` distinguishes no sales from zero revenue."""
    return KeyedTable(spark, path, PRODUCT_REVENUE_SCHEMA, PRODUCT_YEAR_KEY)


def apply_revenue_deltas(table: KeyedTable, deltas: DataFrame, version: int) -> None:
    """Add line count and revenue deltas to the stored rows, deleting rows left with no lines."""
    stored = table.read(version - 1, matching=deltas.select(*PRODUCT_YEAR_KEY))
    totals = (
        stored.unionByName(deltas.select(*stored.columns))
        .groupBy(*PRODUCT_YEAR_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("line_count", "annual_revenue")))
    )
    table.upsert(totals.withColumn(TOMBSTONE_COLUMN, col("line_count") == 0), version)


def restate_product_revenue(
    tables: SalesTables, ledger: OrderLedger, output_path: str
) -> KeyedTable:
    """Refresh the table at ``output_path`` to the ledger's version and return it.

    The first run aggregates all order lines. Later runs assume the lines are immutable and apply
    deltas only for orders that were inserted, deleted or moved to another year. Any other change
    to an order nets to zero.
    """
    table = get_revenue_table(tables.spark, output_path)
    current_version = table.version()
    target_version = ledger.version()
    if current_version is None:
        snapshot = tables.replacing(sales_orders=ledger.orders(target_version))
        table.create(compute_product_annual_revenue(snapshot), target_version)
    elif current_version < target_version:
        order_deltas = stage(
            ledger.moves(current_version, target_version)
            .groupBy("order_id", calendar_year("order_date").alias("order_year"))
            .agg(F.sum("sign").cast("int").alias("sign"))
            .filter(col("sign") != 0)
        )
        revenue_deltas = (
            with_orders(tables.order_lines, tables, order_deltas)
            .groupBy(*PRODUCT_YEAR_KEY)
            .agg(
                F.sum("sign").alias("line_count"),
                F.sum(col("sign") * col("line_total")).alias("annual_revenue"),
            )
        )
        categorised_deltas = join_catalogue(revenue_deltas, tables).select(
            *revenue_deltas.columns
        )
        apply_revenue_deltas(table, stage(categorised_deltas), target_version)
    return table


def get_restatements(table: KeyedTable, since: int) -> DataFrame:
    """Return product-years whose revenue differs from version ``since``. Null means no lines."""
    changed = table.changes(after=since)
    revenue = col("annual_revenue")
    post_images = changed.select(
        *PRODUCT_YEAR_KEY, when(~col(TOMBSTONE_COLUMN), revenue).alias("revenue_after")
    )
    return (
        table.read(since, matching=changed.select(*PRODUCT_YEAR_KEY))
        .select(*PRODUCT_YEAR_KEY, revenue.alias("revenue_before"))
        .join(post_images, PRODUCT_YEAR_KEY, "right")
        .filter(~equal_null("revenue_before", "revenue_after"))
        .withColumn(
            "difference",
            cast_money(null_to_zero("revenue_after") - null_to_zero("revenue_before")),
        )
    )
