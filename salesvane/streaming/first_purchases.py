"""Track each customer's first purchase per category from independent order and line streams."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from salesvane.plans.relations import (
    get_categorised_lines,
    filter_known_customers,
    filter_known_territories,
)
from salesvane.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from salesvane.sources.staging import cached
from salesvane.streaming.job import StreamJob

_ORDER_CATEGORY_KEY = ["order_id", "category_id"]


class FirstPurchaseStream(StreamJob):
    """Maintain each customer's earliest order per category. A backdated order replaces a later one.

    A line may arrive any time before or after its order. Without a watermark, a stream-stream
    join would retain every line indefinitely, so this job buffers a line only until its order
    arrives.
    """

    columns = (
        "customer_id long, category_id long, "
        "first_order_id long, first_order_date timestamp_ntz, territory_id long"
    )
    key = ["customer_id", "category_id"]
    cache_batches = False

    @cached_property
    def orders_seen(self) -> KeyedTable:
        """State table of the orders received so far, used to join late-arriving lines."""
        columns = "order_id long, customer_id long, territory_id long, order_date timestamp_ntz"
        return KeyedTable(
            self.spark, f"{self.output}/orders_seen", columns, ["order_id"]
        )

    @cached_property
    def waiting(self) -> KeyedTable:
        """State table of the categories of pending lines, whose order has not arrived yet."""
        columns = "order_id long, category_id long"
        return KeyedTable(
            self.spark, f"{self.output}/waiting", columns, _ORDER_CATEGORY_KEY
        )

    def updates(self) -> DataFrame:
        orders = (
            self.stream("sales_orders")
            .drop("total_due")
            .withColumn("is_order", lit(True))
        )
        lines = self.stream("order_lines").withColumn("is_order", lit(False))
        return orders.unionByName(lines, allowMissingColumns=True)

    def write(self, batch: DataFrame, version: int) -> None:
        # This job has no Spark state to commit, so its caches can be materialized lazily.
        with cached(batch, eager=False):
            self._match(batch, version)

    def _match(self, batch: DataFrame, version: int) -> None:
        """Join lines to their orders, record the matches and buffer the unmatched lines."""
        new_orders = batch.filter("is_order")
        new_lines = batch.filter(~col("is_order"))
        tables = self.tables_touched_by(new_lines, products="product_id")
        self.orders_seen.upsert(new_orders, version)
        buffered_lines = self.waiting.read(
            version - 1, matching=new_orders.select("order_id")
        )
        categorised_lines = get_categorised_lines(
            tables.replacing(order_lines=new_lines)
        )
        candidate_lines = (
            buffered_lines.withColumn("was_waiting", lit(True))
            .union(categorised_lines.select(*_ORDER_CATEGORY_KEY, lit(False)))
            .groupBy(*_ORDER_CATEGORY_KEY)
            .agg(F.max("was_waiting").alias("was_waiting"))
        )
        stored_orders = self.orders_seen.read(
            version - 1, matching=new_lines.select("order_id").distinct()
        )
        orders = stored_orders.union(new_orders.select(*stored_orders.columns))
        has_order = isnotnull("found")
        joined = candidate_lines.join(
            orders.withColumn("found", lit(True)), "order_id", "left"
        )
        with cached(joined, eager=False) as lines:
            buffer_changes = lines.filter(has_order == col("was_waiting"))
            self.waiting.upsert(
                buffer_changes.withColumn(TOMBSTONE_COLUMN, has_order), version
            )
            self._record(lines.filter(has_order), version)

    def _record(self, purchases: DataFrame, version: int) -> None:
        """Upsert the first purchases that are new or earlier than the stored ones."""
        tables = self.tables_touched_by(purchases, customers="customer_id")
        purchase = struct("first_order_date", "first_order_id", "territory_id")
        earliest = (
            filter_known_territories(purchases, tables)
            .withColumnsRenamed(
                {"order_date": "first_order_date", "order_id": "first_order_id"}
            )
            .groupBy(*self.key)
            .agg(F.min(purchase).alias("purchase"))
        )
        with cached(
            filter_known_customers(earliest, tables), eager=False
        ) as candidates:
            stored = self.table.read(version - 1, matching=candidates.select(*self.key))
            stored_purchases = stored.select(*self.key, purchase.alias("on_record"))
            upserts = candidates.join(stored_purchases, self.key, "left").filter(
                isnull("on_record") | (col("purchase") < col("on_record"))
            )
            self.table.upsert(upserts.select(*self.key, "purchase.*"), version)
