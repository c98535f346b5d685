"""Bucket the source tables so the largest join, order lines to orders, avoids a shuffle."""

from salesvane.sources.schemas import SALES_TABLES
from salesvane.sources.tables import SalesTables

BUCKET_KEYS = {
    "sales_orders": "order_id",
    "order_lines": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}


def write_bucketed_tables(
    tables: SalesTables, database: str, buckets: int
) -> SalesTables:
    """Copy the seven source tables into an existing catalog database and return the copies.

    The large tables are bucketed and sorted by their join key, which costs one shuffle at write
    time and saves one in every later analysis. Tables that already exist are skipped, so an
    interrupted run can be resumed.
    """
    tables.check()
    for name in SALES_TABLES:
        df = getattr(tables, name)
        bucket_key = BUCKET_KEYS.get(name)
        if bucket_key:
            # Unlike repartition, rebalance lets Spark split a partition skewed by a huge order.
            writer = (
                df.hint("rebalance", buckets, bucket_key)
                .write.bucketBy(buckets, bucket_key)
                .sortBy(bucket_key)
            )
        else:
            writer = df.write
        writer.saveAsTable(f"{database}.{name}", format="parquet", mode="ignore")
    return SalesTables.from_catalog(tables.spark, database)
