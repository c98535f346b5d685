"""Sessionize orders into activity periods to identify lapsed and won-back customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from salesvane.functions.dates import month_start, calendar_months_between
from salesvane.functions.labels import LAPSE_MONTHS
from salesvane.plans.customers import order_metric_aggs
from salesvane.plans.relations import filter_known_customers
from salesvane.sources.keyed_table import TOMBSTONE_COLUMN
from salesvane.sources.staging import cached
from salesvane.streaming.job import DEFAULT_FILES_PER_BATCH, StreamJob


class SpellStream(StreamJob):
    """Maintain one row per sequence of a customer's orders with no gap over ``lapse_months``.

    A new order can extend a period or merge two, but never split one. The stored periods are
    therefore sufficient state, and individual orders are not retained.
    """

    columns = (
        "customer_id long, first_order_date timestamp_ntz, last_order_date timestamp_ntz, "
        "order_count long, revenue decimal(38,4), won_back boolean"
    )
    key = ["customer_id", "first_order_date"]
    cache_batches = False

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        lapse_months: int = LAPSE_MONTHS,
    ):
        super().__init__(spark, source, output, files_per_batch)
        self.lapse_months = lapse_months

    def updates(self) -> DataFrame:
        return self.stream("sales_orders").select(
            "customer_id", "order_date", "total_due"
        )

    def write(self, batch: DataFrame, version: int) -> None:
        # Orders in the same month always share a period, so pre-aggregating by month reduces
        # even a very large account to a few rows.
        monthly = (
            batch.groupBy("customer_id", month_start("order_date").alias("month"))
            .agg(*order_metric_aggs())
            .withColumnRenamed("total_revenue", "revenue")
            .drop("month")
        )
        tables = self.tables_touched_by(batch, customers="customer_id")
        with cached(filter_known_customers(monthly, tables)) as incoming:
            stored = self.table.read(
                version - 1, matching=incoming.select("customer_id")
            )
            intervals = stored.drop("won_back").withColumn("is_stored", lit(True))
            intervals = intervals.unionByName(
                incoming.withColumn("is_stored", lit(False))
            )
            self.table.upsert(self._unite(intervals), version)

    def _unite(self, intervals: DataFrame) -> DataFrame:
        """Merge order intervals into activity periods and tombstone superseded stored periods."""
        ordered_window = Window.partitionBy("customer_id").orderBy(
            "first_order_date", "is_stored"
        )
        active_until = F.max("last_order_date").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_months = calendar_months_between("active_until", "first_order_date")
        is_period_start = coalesce(gap_months > self.lapse_months, lit(True))
        period_start = F.max(when(is_period_start, col("first_order_date"))).over(
            ordered_window
        )
        period_window = Window.partitionBy("customer_id", "spell_start")
        latest_start = F.max("spell_start").over(Window.partitionBy("customer_id"))
        is_superseded = col("is_stored") & (
            col("first_order_date") > col("spell_start")
        )
        return (
            intervals.withColumn("active_until", active_until)
            .withColumn("spell_start", period_start)
            .withColumns(
                {
                    "last_order_date": F.max("last_order_date").over(period_window),
                    "order_count": F.sum("order_count").over(period_window),
                    "revenue": F.sum("revenue").over(period_window),
                    "won_back": col("spell_start") < latest_start,
                    TOMBSTONE_COLUMN: is_superseded,
                }
            )
            .filter(is_period_start | is_superseded)
        )

    def result(self, as_of: date | None = None) -> DataFrame:
        """Return the activity periods with their ``status`` on ``as_of`` (default: today)."""
        inactive_months = calendar_months_between(
            "last_order_date", as_of or date.today()
        )
        status = (
            when(col("won_back"), "won_back")
            .when(inactive_months > self.lapse_months, "lapsed")
            .otherwise("active")
        )
        return self.table.read().withColumn("status", status).drop("won_back")
