"""Market basket analysis and customer similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from salesvane.plans import baskets
from salesvane.sources.tables import SalesTables


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least five orders, with their lift."""
    return baskets.find_product_pairs(SalesTables.from_folder(spark, folder))


PRODUCT_PAIR_AFFINITY_SQL = """
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines JOIN products USING (product_id)))
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS both_orders,
       a.n AS order_count, b.n AS other_order_count,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.n * b.n) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING both_orders >= 5"""


def product_bundle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into bundles using connected components of the co-purchase graph."""
    return baskets.find_bundle_groups(SalesTables.from_folder(spark, folder))


PRODUCT_BUNDLE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([product_id, other_product_id]) AS a, unnest([other_product_id, product_id]) AS b
    FROM ({PRODUCT_PAIR_AFFINITY_SQL})
    WHERE 10 * both_orders >= order_count AND 10 * both_orders >= other_order_count),
reachable(a, b) AS (
    SELECT a, a FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a),
grouped AS (SELECT a AS product_id, min(b) AS group_id FROM reachable GROUP BY a)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE a = product_id) AS link_count
FROM grouped"""


def frequent_subcategory_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent itemsets of subcategories ordered together, with their support."""
    return baskets.find_frequent_subcategory_sets(
        SalesTables.from_folder(spark, folder)
    )


FREQUENT_SUBCATEGORY_SETS_SQL = """
WITH RECURSIVE held AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n FROM (
        SELECT DISTINCT order_id, subcategory_id
        FROM order_lines JOIN products USING (product_id)
        JOIN subcategories USING (subcategory_id))),
grown(order_id, n, ids) AS (
    SELECT DISTINCT order_id, n, []::BIGINT[] FROM held
    UNION ALL
    SELECT order_id, held.n, list_append(ids, subcategory_id) FROM grown JOIN held USING (order_id)
    WHERE coalesce(subcategory_id > ids[-1], true)
    QUALIFY 500 * count(*) OVER (PARTITION BY ids, subcategory_id) >= greatest(5000, held.n))
SELECT array_to_string(ids, ',') AS subcategory_ids, len(ids) AS set_size, count(*) AS order_count,
       count(*) / n AS support
FROM grown WHERE len(ids) > 0 GROUP BY ids, n"""


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer pairs whose product sets have high Jaccard similarity, for cross-selling."""
    return baskets.find_similar_customers(SalesTables.from_folder(spark, folder))


SIMILAR_CUSTOMERS_SQL = """
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM (
        SELECT DISTINCT customer_id, product_id FROM order_lines JOIN products USING (product_id)
        JOIN sales_orders USING (order_id) JOIN customers USING (customer_id))
    QUALIFY n >= 10)
SELECT a.customer_id, b.customer_id AS other_customer_id, count(*) AS shared_products,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM owned AS a JOIN owned AS b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.n, b.n HAVING similarity >= 0.5"""
