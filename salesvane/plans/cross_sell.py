"""Cross-sell analysis: unpurchased high-margin categories and their potential revenue.

A *gap* pairs an account with a high-margin category its customer has not bought in any territory.
Each customer's categories are held in a small array, bounded by the size of the category lookup
table. Gaps are computed as an array difference, which avoids joining accounts to categories.
"""

from decimal import Decimal
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    percentile,
    size,
    sort_array,
)

from salesvane.functions import labels
from salesvane.functions.numbers import Number, exact, ratio, integer_divide
from salesvane.operators.joins import add_scalar_columns
from salesvane.plans.customers import ACCOUNT_KEYS
from salesvane.plans.products import unit_margin
from salesvane.plans.relations import (
    get_categorised_lines,
    filter_known_customers,
    filter_known_territories,
    sold_product_lines,
    join_catalogue,
    with_orders,
    with_territory,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

ThresholdGrain = Literal["territory", "territory_category"]

# Mean unit margin a category must exceed to be offered, and a gap's value as a multiple of margin.
MIN_MARGIN = 100
REVENUE_MULTIPLIER = 2.5


def get_high_margin_categories(
    tables: SalesTables, min_margin: Number = MIN_MARGIN
) -> DataFrame:
    """Return categories whose mean unit margin per sold line is strictly above ``min_margin``.

    Lines are counted per product first and margins are applied to those counts, which keeps
    monetary columns out of the order line shuffle.
    """
    line_counts = with_orders(tables.order_lines, tables).groupBy("product_id").count()
    metrics = {"margin_total": unit_margin() * col("count"), "line_count": col("count")}
    return _filter_by_min_margin(
        join_catalogue(line_counts, tables).withColumns(metrics), min_margin
    )


def _filter_by_min_margin(margins: DataFrame, min_margin: Number) -> DataFrame:
    return (
        margins.groupBy("category_id", "category_name")
        .agg(*(F.sum(name).alias(name) for name in ("margin_total", "line_count")))
        .filter(col("margin_total") > col("line_count") * exact(min_margin))
        .withColumn("avg_margin", ratio("margin_total", "line_count"))
    )


def get_purchased_categories(tables: SalesTables) -> DataFrame:
    """Return the sorted category ids ``bought`` per customer id, across all known territories."""
    orders = filter_known_territories(tables.sales_orders, tables)
    return _collect_categories_per_customer(
        with_orders(get_categorised_lines(tables), tables, orders)
    )


def _collect_categories_per_customer(purchases: DataFrame) -> DataFrame:
    category_ids = sort_array(collect_set("category_id")).alias("bought")
    return purchases.groupBy("customer_id").agg(category_ids)


def _total_gap_margin_agg() -> Column:
    """Sum ``targets`` times mean margin over a group's categories, preserving rounding ties.

    A mean such as 1/3 has no exact decimal representation. Each term is therefore split into an
    integer number of ten-thousandths, which sum exactly, and a fractional remainder. Only the sum
    of the remainders is rounded.
    """
    wide_decimal = "decimal(38,0)"
    line_count = col("line_count")
    scaled_margin = (col("margin_total") * 10_000).cast(wide_decimal)
    targets = col("targets").cast(wide_decimal)
    remainder = scaled_margin % line_count * targets
    integer_part = integer_divide(scaled_margin, line_count) * targets + integer_divide(
        remainder, line_count
    )
    fractional_sum = F.sum((remainder % line_count).cast("double") / line_count).cast(
        "decimal(20,12)"
    )
    return (F.sum(integer_part).cast("decimal(22,0)") + fractional_sum) * Decimal(
        "0.0001"
    )


def add_missing_categories(df: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the ``offered`` category ids and those ``missing`` from the nullable ``bought`` array."""
    offered = offers.agg(collect_list("category_id").alias("offered"))
    missing = coalesce(array_except("offered", "bought"), "offered")
    return add_scalar_columns(df, offered).withColumn("missing", missing)


def get_purchase_history(tables: SalesTables) -> DataFrame:
    """Return the distinct categories each customer has purchased in each territory."""
    purchases = (
        with_orders(get_categorised_lines(tables), tables)
        .select("customer_id", "territory_id", "category_id")
        .distinct()
    )
    return (
        with_territory(purchases.join(tables.customers, "customer_id"), tables)
        .join(tables.categories, "category_id")
        .select(
            "customer_id",
            "store_id",
            "territory_id",
            "territory",
            "category_id",
            "category_name",
        )
    )


class CrossSellAnalysis:
    """Cross-sell gap views for a given set of tables, margin threshold and revenue multiplier."""

    def __init__(
        self,
        tables: SalesTables,
        min_margin: Number = MIN_MARGIN,
        multiplier: Number = REVENUE_MULTIPLIER,
    ):
        self.tables = tables
        self.min_margin = min_margin
        self.multiplier = exact(multiplier)

    @cached_property
    def _purchases(self) -> DataFrame:
        """Order lines aggregated by customer and category in one pass, shared by all views."""
        known_territories = self.tables.territories.select(
            "territory_id", lit(True).alias("is_known")
        )
        return stage(
            sold_product_lines(self.tables)
            .join(self.tables.subcategories, "subcategory_id")
            .join(known_territories, "territory_id", "left")
            .groupBy("customer_id", "category_id")
            .agg(
                F.sum(unit_margin()).alias("margin_total"),
                count("*").alias("line_count"),
                bool_or("is_known").alias("in_known_territory"),
            )
        )

    @cached_property
    def offers(self) -> DataFrame:
        """The high-margin categories to offer, computed once."""
        categorised_purchases = self._purchases.join(
            self.tables.categories, "category_id"
        )
        return stage(_filter_by_min_margin(categorised_purchases, self.min_margin))

    def _accounts_missing(self, accounts: DataFrame | None = None) -> DataFrame:
        if accounts is None:
            order_accounts = with_territory(
                self.tables.sales_orders, self.tables
            ).select(*ACCOUNT_KEYS)
            accounts = filter_known_customers(order_accounts.distinct(), self.tables)
        purchased = _collect_categories_per_customer(
            self._purchases.filter("in_known_territory")
        )
        return add_missing_categories(
            accounts.join(purchased, "customer_id", "left"), self.offers
        )

    def offers_with_buyers(self) -> DataFrame:
        """Return the offered categories with their distinct buyer count as ``customer_count``."""
        buyer_counts = self._purchases.groupBy("category_id").agg(
            count("customer_id").alias("customer_count")
        )
        return buyer_counts.join(self.offers, "category_id")

    def gaps(self) -> DataFrame:
        """Return one row per gap, with the category's name and mean margin."""
        return (
            self._accounts_missing()
            .select(*ACCOUNT_KEYS, explode("missing").alias("category_id"))
            .join(self.offers, "category_id")
            .select(*ACCOUNT_KEYS, "category_id", "category_name", "avg_margin")
        )

    def coverage(self) -> DataFrame:
        """Return one row per account and offered category, with an ``is_gap`` flag."""
        account_offers = self._accounts_missing().withColumn(
            "category_id", explode("offered")
        )
        is_gap = array_contains("missing", col("category_id"))
        return account_offers.select(
            *ACCOUNT_KEYS, "category_id", is_gap.alias("is_gap")
        )

    def value(
        self, by: str = "territory", accounts: DataFrame | None = None
    ) -> DataFrame:
        """Return the gap count (``targets``) and ``potential_revenue`` per ``by`` and category.

        To group by a column other than the territory, pass ``accounts`` containing that column.
        """
        gap_counts = (
            self._accounts_missing(accounts)
            .select(by, explode("missing").alias("category_id"))
            .groupBy(by, "category_id")
            .agg(count("*").alias("targets"))
        )
        return gap_counts.join(self.offers, "category_id").withColumn(
            "potential_revenue",
            col("targets") * col("avg_margin") * float(self.multiplier),
        )

    def rollup(
        self,
        p: float = 0.75,
        medium: float = 0.5,
        threshold_grain: ThresholdGrain = "territory",
    ) -> DataFrame:
        """Summarize gaps, missing categories, potential revenue and priority per territory.

        Priority is high at or above percentile ``p`` of the gap counts per territory. With
        ``"territory_category"``, the percentile uses the counts per territory and category.
        """
        if threshold_grain not in ("territory", "territory_category"):
            raise ValueError(
                f"threshold_grain is 'territory' or 'territory_category', not {threshold_grain!r}"
            )
        # The unpartitioned windows process at most one row per territory and category.
        threshold = percentile("targets", p).over(Window.partitionBy())
        totals = (
            self.value()
            .withColumn("threshold", threshold)
            .groupBy("territory")
            .agg(
                F.sum("targets").alias("targets"),
                size(collect_set("category_name")).cast("long").alias("opportunities"),
                (_total_gap_margin_agg() * self.multiplier).alias("revenue"),
                F.max("threshold").alias("threshold"),
            )
        )
        if threshold_grain == "territory":
            totals = totals.withColumn("threshold", threshold)
        return totals.withColumn(
            "opportunity_priority",
            labels.classify_cross_sell_priority("targets", col("threshold"), medium),
        )

    def reach(self) -> DataFrame:
        """Count customers per territory with any gap, and with a gap in every offered category."""
        gap_count = size("missing")
        counts = (
            self._accounts_missing()
            .groupBy("territory")
            .agg(
                count("*").alias("customer_count"),
                count_if(gap_count > 0).alias("target_customers"),
                count_if((gap_count > 0) & (gap_count == size("offered"))).alias(
                    "untouched_customers"
                ),
                F.sum(gap_count).alias("gap_count"),
            )
        )
        return counts.withColumn(
            "target_share", ratio("target_customers", "customer_count")
        )
