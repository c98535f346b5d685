"""Predict churn: the probability that a customer places no order in the next 12 months."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesvane.models.regression import classification_quality, fit_regression
from salesvane.models.snapshots import (
    FEATURES,
    build_customer_snapshots,
    filter_snapshot_day,
    get_training_day,
)
from salesvane.models.store import ModelRun, publish_run
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables


def fit_lapse_risk(tables: SalesTables, holdout_start: date, output: str) -> ModelRun:
    """Fit a logistic model on orders before ``holdout_start`` and evaluate it on the next year."""
    training_day = get_training_day(holdout_start)
    snapshots = stage(build_customer_snapshots(tables, [training_day, holdout_start]))
    labelled = snapshots.withColumn("lapsed", col("next_orders") == 0)
    model = fit_regression(
        filter_snapshot_day(labelled, training_day),
        FEATURES,
        "lapsed",
        "binomial",
        "lapse_probability",
    )
    predictions = model.transform(filter_snapshot_day(labelled, holdout_start)).select(
        "customer_id", "prior_orders", "lapsed", "lapse_probability"
    )
    metrics_fn = partial(
        classification_quality, outcome="lapsed", probability="lapse_probability"
    )
    return publish_run(output, predictions, metrics_fn, model)


def score_lapse_risk(tables: SalesTables, run: ModelRun, day: date) -> DataFrame:
    """Return each customer's ``lapse_probability`` for the 12 months starting on ``day``."""
    scored = run.model().transform(build_customer_snapshots(tables, [day]))
    return scored.select("customer_id", "lapse_probability")
