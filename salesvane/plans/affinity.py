"""Category affinity metrics and next-best-category recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from salesvane.functions.numbers import Number
from salesvane.operators.joins import add_scalar_columns
from salesvane.plans.cross_sell import (
    MIN_MARGIN,
    get_purchased_categories,
    get_high_margin_categories,
    add_missing_categories,
)
from salesvane.plans.relations import filter_known_customers
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables


def compute_category_affinity(tables: SalesTables) -> DataFrame:
    """Compute confidence and lift for each ordered pair of categories with a buyer in common."""
    return _compute_affinity_metrics(
        filter_known_customers(get_purchased_categories(tables), tables)
    )


def _compute_affinity_metrics(purchases_df: DataFrame) -> DataFrame:
    # Pre-aggregate customers by category set. Pairs are then generated once per distinct set, so
    # their number is bounded by the category count rather than the customer count.
    category_sets_df = stage(
        purchases_df.groupBy("bought").agg(count("*").alias("customers"))
    )
    cooccurrence_df = (
        category_sets_df.withColumn("category_id", explode("bought"))
        .withColumn("other_category_id", explode("bought"))
        .groupBy("category_id", "other_category_id")
        .agg(F.sum("customers").alias("both_customers"))
    )

    def count_buyers(category_col: str) -> Column:
        # A category's self-pair counts all of its buyers, so it is always the maximum.
        return F.max("both_customers").over(Window.partitionBy(category_col))

    pairs_df = cooccurrence_df.withColumns(
        {
            "customer_count": count_buyers("category_id"),
            "other_customer_count": count_buyers("other_category_id"),
        }
    ).filter(col("category_id") != col("other_category_id"))
    confidence = col("both_customers") / col("customer_count")
    return add_scalar_columns(
        pairs_df, category_sets_df.agg(F.sum("customers").alias("buyers"))
    ).select(
        *pairs_df.columns,
        confidence.alias("confidence"),
        (confidence * col("buyers") / col("other_customer_count")).alias("lift"),
    )


def recommend_next_best_category(
    tables: SalesTables, min_margin: Number = MIN_MARGIN
) -> DataFrame:
    """Recommend the best high-margin category that each customer has not yet purchased.

    Association rules (purchased category -> offer) are sorted once by descending confidence, and
    each customer gets the first that applies. If none does, the lowest category IDs are used with
    a confidence of zero.
    """

    def build_rule(
        confidence: Column, consequent: Column, antecedent: Column
    ) -> Column:
        sort_key = (-confidence).alias("order")
        return struct(sort_key, consequent.alias("offer"), antecedent.alias("because"))

    def is_applicable(rule: Column) -> Column:
        has_antecedent = array_contains("bought", rule.because)
        return has_antecedent & array_contains("missing", rule.offer)

    offers_df = stage(get_high_margin_categories(tables, min_margin))
    purchases_df = stage(
        filter_known_customers(get_purchased_categories(tables), tables)
    )
    affinity_rule = build_rule(
        col("confidence"), col("other_category_id"), col("category_id")
    )
    rules_df = (
        _compute_affinity_metrics(purchases_df)
        .join(
            offers_df.select(col("category_id").alias("other_category_id")),
            "other_category_id",
        )
        .agg(sort_array(collect_list(affinity_rule)).alias("rules"))
    )
    fallback_rule = build_rule(lit(0.0), array_min("missing"), array_min("bought"))
    # The recommendation depends only on the purchased categories, so compute it once per set.
    category_sets_df = add_missing_categories(
        purchases_df.select("bought").distinct(), offers_df
    )
    recommendations_df = add_scalar_columns(
        category_sets_df.filter(size("missing") > 0), rules_df
    ).select(
        "bought",
        coalesce(get(F.filter("rules", is_applicable), 0), fallback_rule).alias("best"),
    )
    return purchases_df.join(stage(recommendations_df), "bought").select(
        "customer_id",
        col("best.offer").alias("category_id"),
        col("best.because").alias("because_category_id"),
        F.abs("best.order").alias("confidence"),
    )
