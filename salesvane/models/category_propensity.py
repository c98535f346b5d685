"""Predict the probability that a customer starts buying a high-margin category within 12 months."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log1p,
    size,
    struct,
    when,
)

from salesvane.functions.dates import before, calendar_day
from salesvane.functions.numbers import Number, exact, null_to_zero
from salesvane.models import snapshots
from salesvane.models.regression import classification_quality, fit_regression
from salesvane.models.store import ModelRun, publish_run
from salesvane.plans.cross_sell import MIN_MARGIN, add_missing_categories
from salesvane.plans.products import unit_margin
from salesvane.plans.relations import get_categorised_lines, with_orders
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

FEATURES = [
    *snapshots.FEATURES,
    "log_categories",
    "log_offers_taken",
    "log_category_share",
]


def fit_category_propensity(
    tables: SalesTables,
    holdout_start: date,
    output: str,
    min_margin: Number = MIN_MARGIN,
) -> ModelRun:
    """Fit a logistic model on orders before ``holdout_start`` and evaluate it on the next year."""
    training_day = snapshots.get_training_day(holdout_start)
    examples = stage(
        _build_offer_features(tables, [training_day, holdout_start], min_margin)
    )
    model = fit_regression(
        snapshots.filter_snapshot_day(examples, training_day),
        FEATURES,
        "converted",
        "binomial",
        "propensity",
    )
    predictions = model.transform(
        snapshots.filter_snapshot_day(examples, holdout_start)
    ).select("customer_id", "category_id", "converted", "propensity")
    metrics_fn = partial(
        classification_quality, outcome="converted", probability="propensity"
    )
    return publish_run(output, predictions, metrics_fn, model)


def score_category_propensity(
    tables: SalesTables, run: ModelRun, day: date, min_margin: Number = MIN_MARGIN
) -> DataFrame:
    """Predict each customer's ``propensity`` for every offered category not bought before ``day``."""
    scored = run.model().transform(_build_offer_features(tables, [day], min_margin))
    return scored.select("customer_id", "category_id", "propensity")


def _build_offer_features(
    tables: SalesTables, days: Sequence[date], min_margin: Number
) -> DataFrame:
    """Build features and a label per snapshot day, customer and offered category not yet bought.

    Only customers with an order line before the snapshot day are included. The offered categories
    are determined from order lines before the latest of ``days``.
    """
    is_past = before("order_date", max(days))
    first_purchases = stage(
        get_categorised_lines(tables)
        .withColumn("above_cut", unit_margin() - exact(min_margin))
        .transform(with_orders, tables)
        .groupBy("customer_id", "category_id")
        .agg(
            F.min("order_date").alias("first_bought"),
            F.sum(when(is_past, col("above_cut"))).alias("above_cut"),
        )
    )
    margins = first_purchases.groupBy("category_id").agg(
        F.sum("above_cut").alias("above_cut")
    )
    offers = margins.filter(col("above_cut") > 0)

    def collect_categories(condition: Column) -> Column:
        return collect_list(when(condition, col("category_id")))

    def build_category_snapshot(day: date) -> Column:
        return struct(
            lit(day).alias("day"),
            collect_categories(before("first_bought", day)).alias("bought"),
            collect_categories(snapshots.is_within_horizon("first_bought", day)).alias(
                "started"
            ),
        )

    category_snapshots = (
        first_purchases.groupBy("customer_id")
        .agg(array(*map(build_category_snapshot, days)).alias("standings"))
        .select("customer_id", inline("standings"))
        .filter(size("bought") > 0)
    )
    customers = snapshots.build_customer_snapshots(tables, days).join(
        category_snapshots, ["customer_id", "day"]
    )
    return (
        add_missing_categories(customers, offers)
        .withColumn("log_categories", log1p(size("bought")))
        .withColumn("log_offers_taken", log1p(size("offered") - size("missing")))
        .withColumn("category_id", explode("missing"))
        .join(
            stage(_compute_category_shares(first_purchases, days)),
            ["day", "category_id"],
            "left",
        )
        .withColumn("log_category_share", log1p(null_to_zero("share") * 100))
        .withColumn("converted", array_contains("started", col("category_id")))
        .select("day", "customer_id", "category_id", "converted", *FEATURES)
    )


def _compute_category_shares(
    first_purchases: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each category's ``share`` of the first purchases made before each snapshot day."""
    return (
        first_purchases.withColumn("day", explode(lit(list(days))))
        .filter(calendar_day("first_bought") < col("day"))
        .groupBy("day", "category_id")
        .count()
        .withColumn(
            "share", col("count") / F.sum("count").over(Window.partitionBy("day"))
        )
    )
