"""Running totals per product, account and territory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, year

from salesvane.functions.dates import calendar_day
from salesvane.functions.numbers import sum_money, ratio
from salesvane.jobs import product_revenue
from salesvane.plans.customers import ACCOUNT_KEYS, order_metric_aggs
from salesvane.plans.products import compute_product_annual_revenue
from salesvane.plans.relations import (
    filter_known_customers,
    filter_known_territories,
    with_territory,
)
from salesvane.sources.staging import cached
from salesvane.streaming.job import StreamJob


class ProductRevenueStream(StreamJob):
    """Maintain line count and revenue per product and order year as order lines arrive."""

    columns = product_revenue.PRODUCT_REVENUE_SCHEMA
    key = product_revenue.PRODUCT_YEAR_KEY
    cache_batches = False

    def updates(self) -> DataFrame:
        return self.stream("order_lines")

    def write(self, batch: DataFrame, version: int) -> None:
        tables = self.tables_touched_by(
            batch, sales_orders="order_id", products="product_id"
        )
        batch_revenue = compute_product_annual_revenue(
            tables.replacing(order_lines=batch)
        )
        with cached(batch_revenue.select(*self.table.schema.names)) as deltas:
            product_revenue.apply_revenue_deltas(self.table, deltas, version)


class AccountMetricsStream(StreamJob):
    """Maintain order count, revenue and first and last order dates per account as orders arrive."""

    columns = (
        "customer_id long, territory string, order_count long, total_revenue decimal(38,4), "
        "avg_order_value double, first_order_date timestamp_ntz, last_order_date timestamp_ntz"
    )
    key = ACCOUNT_KEYS

    def updates(self) -> DataFrame:
        orders = with_territory(self.stream("sales_orders"), self.static_tables())
        return orders.groupBy(*ACCOUNT_KEYS).agg(*order_metric_aggs())

    def write(self, batch: DataFrame, version: int) -> None:
        accounts = filter_known_customers(batch, self.static_tables())
        avg_order_value = ratio("total_revenue", "order_count")
        self.table.upsert(
            accounts.withColumn("avg_order_value", avg_order_value), version
        )


class DailyRevenueStream(StreamJob):
    """Maintain daily and year-to-date revenue per territory as orders arrive."""

    columns = (
        "territory_id long, order_day date, order_count long, "
        "revenue decimal(38,4), revenue_ytd decimal(38,4)"
    )
    key = ["territory_id", "order_day"]

    def updates(self) -> DataFrame:
        return (
            filter_known_territories(self.stream("sales_orders"), self.static_tables())
            .groupBy("territory_id", calendar_day("order_date").alias("order_day"))
            .agg(
                count("*").alias("order_count"), sum_money("total_due").alias("revenue")
            )
        )

    def write(self, batch: DataFrame, version: int) -> None:
        """Upsert each changed day and the later days in its year, whose YTD totals also change."""
        unchanged_days = self.table.read(at=version - 1).join(
            batch, self.key, "left_anti"
        )
        days = unchanged_days.drop("revenue_ytd").withColumn("changed", lit(False))
        days = days.unionByName(batch.withColumn("changed", lit(True)))
        ytd_window = Window.partitionBy("territory_id", year("order_day")).orderBy(
            "order_day"
        )
        totals = days.withColumns(
            {
                "revenue_ytd": F.sum("revenue").over(ytd_window),
                "affected": F.max("changed").over(ytd_window),
            }
        )
        self.table.upsert(totals.filter("affected"), version)
