"""Market basket analysis and customer similarity.

A *basket* is the set of distinct products or subcategories on one order's lines. The order
itself does not need to exist in the orders table.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    explode,
    greatest,
    size,
)

from salesvane.functions.numbers import Number, exact
from salesvane.operators.components import connected_components
from salesvane.operators.itemsets import frequent_itemsets
from salesvane.operators.joins import skew_safe_join
from salesvane.operators.pairs import frequent_pairs
from salesvane.operators.similarity import similar_sets
from salesvane.plans.relations import (
    get_customer_orders,
    get_product_lines,
    with_orders,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables


def find_product_pairs(tables: SalesTables, min_orders: int = 5) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets, with their lift."""
    basket_items = get_product_lines(tables).select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    expected_count = col("baskets") / col("all_baskets") * col("other_baskets")
    return frequent_pairs(basket_items, min_orders).select(
        col("item").alias("product_id"),
        col("other_item").alias("other_product_id"),
        col("together").alias("both_orders"),
        col("baskets").alias("order_count"),
        col("other_baskets").alias("other_order_count"),
        (col("together") / expected_count).alias("lift"),
    )


def find_bundle_groups(
    tables: SalesTables, min_orders: int = 5, min_share: Number = 0.1
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    A pair forms an edge only if it appears in at least ``min_share`` of each product's baskets.
    This stops a best seller that co-occurs with everything from merging the whole catalogue into
    one component.
    """
    max_order_count = greatest("order_count", "other_order_count")
    edges = stage(
        find_product_pairs(tables, min_orders)
        .filter(col("both_orders") >= max_order_count * exact(min_share))
        .select("product_id", "other_product_id")
    )
    components = connected_components(edges, *edges.columns).toDF(
        "product_id", "group_id"
    )
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        edges.select(explode(array(*edges.columns)).alias("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("link_count"))
    )
    return (
        skew_safe_join(
            components, component_sizes, ["group_id"], spread_by=["product_id"]
        )
        .join(degrees, "product_id")
        .select("product_id", "group_id", "group_size", "link_count")
    )


def find_frequent_subcategory_sets(
    tables: SalesTables, min_orders: int = 10, min_support: Number = 0.002
) -> DataFrame:
    """Find all subcategory itemsets that meet both ``min_orders`` and ``min_support``."""
    baskets = stage(
        get_product_lines(tables)
        .join(tables.subcategories, "subcategory_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_set("subcategory_id").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_baskets = max(min_orders, math.ceil(basket_count * exact(min_support)))
    return frequent_itemsets(baskets, min_baskets).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("subcategory_ids"),
        size("itemset").cast("long").alias("set_size"),
        col("baskets").alias("order_count"),
        (col("baskets") / basket_count).alias("support"),
    )


def find_similar_customers(
    tables: SalesTables, threshold: Number = 0.5, min_products: int = 10
) -> DataFrame:
    """Find all customer pairs whose product sets meet the Jaccard similarity ``threshold``."""
    purchases = with_orders(
        get_product_lines(tables), tables, get_customer_orders(tables)
    ).select(col("customer_id").alias("owner"), col("product_id").alias("item"))
    return similar_sets(purchases, threshold, min_products).toDF(
        "customer_id", "other_customer_id", "shared_products", "similarity"
    )
