"""Product recommendations based on the purchases of customers with similar preferences.

A customer's preference vector counts their purchased products per product line. From these vectors
the model learns a line-to-line transition matrix, which gives each customer an *affinity* for every
line. A product's score is that affinity times its share of its line's recent demand.

Products rank the same within a line for every customer, so a customer's top products overall are
among the first few unpurchased products of each line. Finding them takes constant work per
customer, with no customer-by-customer or customer-by-product cross join.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from salesvane.functions.dates import before, calendar_days_between
from salesvane.functions.numbers import null_to_zero, ratio
from salesvane.models.store import ModelRun, publish_run
from salesvane.operators.joins import skew_safe_join, add_scalar_columns
from salesvane.operators.ranking import numbered
from salesvane.plans.relations import (
    get_customer_orders,
    get_product_lines,
    with_orders,
)
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

NUM_RECOMMENDATIONS = 10

# Half-life of the exponential decay applied to a purchase's contribution to product demand.
HALF_LIFE_DAYS = 180

# Number of top products per line sent to every task. Customers whose recommendations need
# lower-ranked products fall back to a join-based path.
TOP_PRODUCTS_PER_LINE = 64

# Caps the size of the customer x line x top product array, which sets a task's chunk size.
_MAX_MATRIX_CELLS = 1 << 25

_PURCHASE_KEY = ["customer_id", "product_id"]


def fit_recommendations(
    tables: SalesTables,
    holdout_start: date,
    output: str,
    offers: int = NUM_RECOMMENDATIONS,
    depth: int = TOP_PRODUCTS_PER_LINE,
) -> ModelRun:
    """Recommend unpurchased products from orders before ``holdout_start`` and count holdout hits.

    The quality metrics compare those hits with a baseline that recommends the most popular
    products. ``depth`` affects only how the recommendations are computed, not the result.
    """
    purchases = stage(_purchases(tables, holdout_start))
    history = purchases.filter(isnotnull("age_days"))
    holdout = purchases.filter("bought_later")
    product_ranks = stage(_rank_products_by_line(history))
    top_products = product_ranks.filter(col("place") <= depth)
    profiles = stage(_build_customer_profiles(history, top_products))

    customer_recs = stage(
        _recommend_from_top_products(profiles, top_products, offers, depth)
    )
    recommendations = customer_recs.select("customer_id", posexplode("offers")).select(
        "customer_id",
        (col("pos") + 1).cast("long").alias("offer_rank"),
        col("col").alias("product_id"),
    )
    fallback_customers = customer_recs.filter(size("interests") > 0)
    if not fallback_customers.isEmpty():
        fallback_recs = _recommend_via_joins(
            fallback_customers, history, product_ranks, offers
        )
        recommendations = recommendations.union(fallback_recs)
    return publish_run(
        output,
        recommendations,
        lambda df: _count_hits(df, history, holdout, product_ranks, offers),
    )


def _purchases(tables: SalesTables, cutoff: date) -> DataFrame:
    """Return the first-purchase age at ``cutoff`` and a holdout flag per customer and product.

    Product lines are indexed from 1. Products without a line are assigned to line 0.
    """
    line_index = row_number().over(Window.orderBy("subcategory_id"))
    lines = tables.subcategories.select("subcategory_id", line_index.alias("line"))
    is_past = before("order_date", cutoff)
    return (
        with_orders(get_product_lines(tables), tables, get_customer_orders(tables))
        .join(lines, "subcategory_id", "left")
        .groupBy(*_PURCHASE_KEY, null_to_zero("line").alias("line"))
        .agg(
            F.max(
                when(is_past, calendar_days_between("order_date", lit(cutoff)))
            ).alias("age_days"),
            bool_or(~is_past).alias("bought_later"),
        )
    )


def _look_up(
    purchases: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Skew-safe join on customer or product, where one hot key may hold a third of the rows."""
    return skew_safe_join(purchases, lookup, [key], how, spread_by=_PURCHASE_KEY)


def _rank_products_by_line(history: DataFrame) -> DataFrame:
    """Return each product's ``buyers``, and its demand rank (``place``) and ``share`` by line."""
    # Sum as decimals so that ties in demand are deterministic regardless of partitioning.
    weight = F.pow(0.5, col("age_days") / HALF_LIFE_DAYS).cast("decimal(13,12)")
    products = history.groupBy("product_id", "line").agg(
        count("*").alias("buyers"), F.sum(weight).alias("demand")
    )
    return numbered(
        products, [-col("demand"), "product_id"], ["line"], running="demand"
    ).select(
        "product_id",
        "line",
        "buyers",
        col("position").alias("place"),
        null_to_zero(ratio("demand", "running_total")).alias("share"),
    )


def _build_customer_profiles(history: DataFrame, top_products: DataFrame) -> DataFrame:
    """Collect each customer's product counts by line (``taste``) and ``owned`` top product ranks."""
    line_counts = history.groupBy("customer_id", "line").agg(
        count("*").alias("products")
    )
    preferences = line_counts.select(
        "customer_id", struct("line", "products").alias("taste")
    )
    purchased = _look_up(history, top_products.drop("line"), "product_id").select(
        "customer_id", struct("line", "place").alias("owned")
    )
    return (
        preferences.unionByName(purchased, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(collect_list("taste").alias("taste"), collect_list("owned").alias("owned"))
    )


def _make_preference_matrix_builder(
    line_count: int,
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that converts a batch of profiles to a customer x product line matrix."""

    def build_matrix(profiles: pa.RecordBatch) -> np.ndarray:
        lines, counts = (
            field.to_numpy() for field in profiles["taste"].flatten().flatten()
        )
        preferences = np.zeros((profiles.num_rows, line_count))
        preferences[profiles["taste"].value_parent_indices().to_numpy(), lines] = counts
        return preferences

    return build_matrix


def _compute_line_transitions(profiles: DataFrame, line_count: int) -> np.ndarray:
    """Return a matrix whose row ``a`` is the distribution of line ``a`` buyers' other purchases."""
    build_matrix = _make_preference_matrix_builder(line_count)

    def sum_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((line_count, line_count))
        for preferences in map(build_matrix, batches):
            shares = preferences / preferences.sum(axis=1, keepdims=True)
            cooccurrence += shares.T @ preferences - np.diag(shares.sum(axis=0))
        yield pa.record_batch(
            {"cell": np.arange(cooccurrence.size), "weight": cooccurrence.ravel()}
        )

    partials = profiles.select("taste").mapInArrow(
        sum_cooccurrences, "cell long, weight double"
    )
    cells = partials.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    # Additive smoothing gives every customer a non-zero affinity for every line.
    cooccurrence = np.full((line_count, line_count), 1e-6)
    cooccurrence.flat[cells["cell"].to_numpy()] += cells["weight"].to_numpy().round(6)
    return cooccurrence / cooccurrence.sum(axis=1, keepdims=True)


def _recommend_from_top_products(
    profiles: DataFrame, top_products: DataFrame, offers: int, depth: int
) -> DataFrame:
    """Return each customer's top ``offers``, or their affinities if they need the fallback path.

    Customers who exhaust a line's top products get their affinities in ``interests`` instead.
    """
    top_table = top_products.select(
        "line", col("place") - 1, "product_id", "share"
    ).toArrow()
    lines, slots, top_ids, top_shares = (
        column.to_numpy() for column in top_table.columns
    )
    shape = (lines.max(initial=0) + 1, depth)
    product_ids = np.zeros(shape, dtype=np.int64)
    shares = np.full(shape, -1.0)
    product_ids[lines, slots], shares[lines, slots] = top_ids, top_shares
    transitions = _compute_line_transitions(profiles, len(shares))
    build_matrix = _make_preference_matrix_builder(len(shares))

    def to_list_array(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        mask = np.broadcast_to(mask, matrix.shape)
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=1).cumsum()), matrix[mask]
        )

    def recommend_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        affinities = build_matrix(batch) @ transitions
        rows = np.arange(batch.num_rows)
        owned_lines, ranks = (
            field.to_numpy() for field in batch["owned"].flatten().flatten()
        )
        eligible = np.ones((batch.num_rows, *shape), dtype=bool)
        eligible[
            batch["owned"].value_parent_indices().to_numpy(), owned_lines, ranks - 1
        ] = False
        # The last slot is a sentinel for the rest of the line: it is always eligible, and
        # selecting it sends the customer to the fallback path.
        eligible[:, :, -1] = True
        next_slots = eligible.argmax(axis=2)
        selections = []
        for _ in range(offers):
            line = (affinities * shares[np.arange(len(shares)), next_slots]).argmax(
                axis=1
            )
            slot = next_slots[rows, line]
            selections.append((line, slot))
            eligible[rows, line, slot] = slot == depth - 1
            next_slots[rows, line] = eligible[rows, line].argmax(axis=1)
        line, slot = np.stack(selections, axis=2)
        has_product = shares[line, slot] >= 0
        needs_fallback = (has_product & (slot == depth - 1)).any(axis=1, keepdims=True)
        return pa.record_batch(
            {
                "customer_id": batch["customer_id"],
                "offers": to_list_array(
                    product_ids[line, slot], has_product & ~needs_fallback
                ),
                "interests": to_list_array(affinities, needs_fallback),
            }
        )

    def recommend_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step = max(1, _MAX_MATRIX_CELLS // shares.size)
        for batch in batches:
            yield from (
                recommend_batch(batch.slice(i, step))
                for i in range(0, len(batch), step)
            )

    return profiles.mapInArrow(
        recommend_in_chunks,
        "customer_id long, offers array<long>, interests array<double>",
    )


def _find_top_unpurchased_ranks(
    purchased: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return each group's top ``k`` unpurchased ranks as ``places``, for any number of purchases.

    The ``n``-th unpurchased rank is ``n`` plus the number of purchased ranks that have fewer than
    ``n`` unpurchased ranks above them.
    """
    unpurchased_above = col("place") - col("position")
    ranks = array(*(count_if(unpurchased_above < n) + n for n in range(1, k + 1)))
    ranked = numbered(purchased.select(*keys, "place"), ["place"], keys)
    return ranked.groupBy(*keys).agg(ranks.alias("places"))


def _recommend_via_joins(
    customers: DataFrame, history: DataFrame, product_ranks: DataFrame, offers: int
) -> DataFrame:
    """Apply the scoring of ``_recommend_from_top_products`` using joins, with no depth limit."""
    keys = ["customer_id", "line"]
    purchased = stage(
        _look_up(history, customers.select("customer_id"), "customer_id", "left_semi")
    )
    purchased = _look_up(purchased, product_ranks.drop("line"), "product_id")
    default_ranks = sequence(lit(1), lit(offers)).cast("array<long>")
    score = col("interest") * col("share")
    score_window = Window.partitionBy("customer_id").orderBy(
        score.desc(), "line", "place"
    )
    candidates = stage(
        customers.select(
            "customer_id", posexplode("interests").alias("line", "interest")
        )
        .join(_find_top_unpurchased_ranks(purchased, keys, offers), keys, "left")
        .withColumn("place", explode(coalesce("places", default_ranks)))
        .drop("places")
    )
    return (
        skew_safe_join(
            candidates, product_ranks, ["line", "place"], spread_by=["customer_id"]
        )
        .withColumn("offer_rank", row_number().over(score_window))
        .filter(col("offer_rank") <= offers)
        .select("customer_id", col("offer_rank").cast("long"), "product_id")
    )


def _count_hits(
    recs: DataFrame,
    history: DataFrame,
    holdout: DataFrame,
    product_ranks: DataFrame,
    offers: int,
) -> DataFrame:
    """Return one row with the holdout hit counts of the model and of the popularity baseline."""
    by_popularity = numbered(product_ranks, [-col("buyers"), "product_id"])
    ranking = stage(by_popularity.select("product_id", col("position").alias("place")))
    holdout_customers = holdout.select("customer_id").distinct()
    prior_purchases = stage(
        _look_up(history, holdout_customers, "customer_id", "left_semi")
    )
    baseline_hits = (
        _find_top_unpurchased_ranks(
            _look_up(prior_purchases, ranking, "product_id"), ["customer_id"], offers
        )
        .withColumn("place", explode("places"))
        .join(_look_up(holdout, ranking, "product_id"), ["customer_id", "place"])
        .agg(count("*").alias("most_bought_hits"))
    )
    hits = recs.join(holdout, _PURCHASE_KEY).agg(count("*").alias("hits"))
    return add_scalar_columns(hits, baseline_hits)
