"""Joins shared by the analyses. Rows with a null or unmatched foreign key are dropped.

These joins use no broadcast hints. Spark broadcasts a table whose measured size is below the
broadcast threshold, which always holds for the three lookup tables, and shuffles it otherwise.

Customers, orders and products grow with the business and can be skewed: a single key can account
for a third of the rows. Callers therefore aggregate before joining wherever possible. The helpers
that join unaggregated lines or orders salt the hot keys.
"""

from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnotnull, row_number

from salesvane.functions.numbers import null_to_zero
from salesvane.functions.text import territory_label
from salesvane.operators.joins import (
    HotKeys,
    find_hot_keys,
    can_broadcast,
    estimate_join_partitions,
    salted_join,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

_line_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, HotKeys]] = (
    WeakKeyDictionary()
)
_sampling_lock = Lock()

# In the shared sold lines, the 1-based row number of the matched product row, or null if unmatched.
_LISTING = "_listing"


def filter_known_territories(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Keep only the rows with a matching territory."""
    return df.join(tables.territories, "territory_id", "left_semi")


def with_territory(df: DataFrame, tables: SalesTables, how: str = "inner") -> DataFrame:
    """Add the ``territory`` label."""
    labels = tables.territories.select(
        "territory_id", territory_label().alias("territory")
    )
    return df.join(labels, "territory_id", how)


def join_category(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Join each row to its subcategory and category."""
    return df.join(tables.subcategories, "subcategory_id").join(
        tables.categories, "category_id"
    )


def filter_known_customers(aggregates: DataFrame, tables: SalesTables) -> DataFrame:
    """Keep only the aggregated rows with a matching customer."""
    # Unlike a semi join, an inner join lets Spark broadcast a small left side, such as a batch.
    return aggregates.join(tables.customers.select("customer_id"), "customer_id")


def join_catalogue(aggregates: DataFrame, tables: SalesTables) -> DataFrame:
    """Add product, subcategory and category columns to aggregated rows."""
    return join_category(aggregates.join(tables.products, "product_id"), tables)


def join_lines(
    lines: DataFrame,
    tables: SalesTables,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows of ``tables.order_lines`` to a dimension on ``order_id`` or ``product_id``.

    Unless the dimension can be broadcast, hot keys are salted to keep task sizes bounded.
    """
    if can_broadcast(dimension):
        return lines.join(dimension, key, how)
    source = tables.order_lines
    keys = ["order_id", "product_id"]
    with _sampling_lock:
        if source not in _line_hot_keys_cache:
            _line_hot_keys_cache[source] = find_hot_keys(source, keys)
    num_partitions = estimate_join_partitions(source, dimension, key)
    return salted_join(
        lines,
        dimension,
        key,
        how,
        _line_hot_keys_cache[source][key],
        keys,
        num_partitions,
    )


def with_orders(
    lines: DataFrame, tables: SalesTables, orders: DataFrame | None = None
) -> DataFrame:
    """Add order columns to each line from ``orders``, which defaults to all sales orders."""
    return join_lines(
        lines, tables, tables.sales_orders if orders is None else orders, "order_id"
    )


def sold_lines(tables: SalesTables) -> DataFrame:
    """Return the order lines inner-joined to their orders."""
    if tables.sold_lines is not None:
        # Drop the extra copies of a line that duplicate product rows create.
        return tables.sold_lines.filter(null_to_zero(_LISTING) <= 1).drop(_LISTING)
    return with_orders(tables.order_lines, tables)


def sold_product_lines(tables: SalesTables) -> DataFrame:
    """Return the order lines inner-joined to their orders and products."""
    if tables.sold_lines is not None:
        return tables.sold_lines.filter(isnotnull(_LISTING)).drop(_LISTING)
    # Join orders last so that each order's lines stay co-located for per-order operations.
    return with_orders(get_product_lines(tables), tables)


def with_shared_sold_lines(tables: SalesTables) -> SalesTables:
    """Return a copy of ``tables`` with lines pre-joined to orders and products, staged for reuse.

    The shared lines omit the product name, which analyses add after aggregating.
    """
    shared_tables = tables.replacing(order_lines=_with_cached_count(tables.order_lines))
    products = tables.products.drop("product_name")
    product_window = Window.partitionBy("product_id").orderBy(*products.columns)
    products = products.withColumn(_LISTING, row_number().over(product_window))

    def join_products(lines: DataFrame) -> DataFrame:
        return join_lines(lines, shared_tables, products, "product_id", "left")

    # If products can be broadcast, join them last so their columns are never shuffled. Otherwise
    # join orders last, which keeps each order's lines co-located for the per-customer totals.
    if can_broadcast(products):
        joined = join_products(sold_lines(shared_tables))
    else:
        joined = with_orders(join_products(shared_tables.order_lines), shared_tables)
    shared_tables.sold_lines = stage(joined)
    return shared_tables


def _with_cached_count(df: DataFrame) -> DataFrame:
    """Return a copy of ``df`` with a memoized ``count()``, which sampling and join sizing call."""
    copy = df.select("*")
    copy.count = cache(df.count)
    return copy


def get_product_lines(tables: SalesTables) -> DataFrame:
    """Return the order lines inner-joined to products, including those with no subcategory."""
    return join_lines(tables.order_lines, tables, tables.products, "product_id")


def get_categorised_lines(tables: SalesTables) -> DataFrame:
    """Return the order lines with their product, subcategory and category columns."""
    return join_category(get_product_lines(tables), tables)


def get_customer_lines(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Return the sold lines with a matching customer.

    Stage ``lines`` first, as this function may count and sample it.
    """
    key = "customer_id"
    customers = tables.customers.select(key)
    hot_keys = {} if can_broadcast(customers) else find_hot_keys(lines, [key])[key]
    num_partitions = estimate_join_partitions(lines, customers, key)
    return salted_join(
        lines, customers, key, "inner", hot_keys, ["product_id"], num_partitions
    )


def join_orders_salted(
    orders: DataFrame, tables: SalesTables, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join unaggregated orders on ``customer_id``, salting hot keys of ``tables.sales_orders``."""
    key = "customer_id"
    hot_keys = (
        {}
        if can_broadcast(customers)
        else find_hot_keys(tables.sales_orders, [key])[key]
    )
    return salted_join(orders, customers, key, how, hot_keys, ["order_id"])


def get_customer_orders(tables: SalesTables) -> DataFrame:
    """Return the orders with a matching customer."""
    return join_orders_salted(
        tables.sales_orders, tables, tables.customers, "left_semi"
    )
