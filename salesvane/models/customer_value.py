"""Forecast each customer's 12-month revenue as expected orders times expected order value.

Revenue is too heavy-tailed to regress on directly, while order counts are well behaved.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, try_divide, when

from salesvane.models.regression import fit_regression
from salesvane.models.snapshots import (
    FEATURES,
    build_customer_snapshots,
    filter_snapshot_day,
    get_training_day,
)
from salesvane.models.store import ModelRun, publish_run
from salesvane.operators.ranking import add_quantile_buckets
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

# Prior weight, in orders, for shrinking a customer's order value towards their customer type's mean.
PRIOR_ORDERS = 2


def fit_customer_value(
    tables: SalesTables, holdout_start: date, output: str
) -> ModelRun:
    """Fit on orders before ``holdout_start`` and evaluate the forecast on the next year."""
    training_day = get_training_day(holdout_start)
    snapshots = stage(build_customer_snapshots(tables, [training_day, holdout_start]))
    model = fit_regression(
        filter_snapshot_day(snapshots, training_day),
        FEATURES,
        "next_orders",
        "poisson",
        "expected_orders",
    )
    holdout = filter_snapshot_day(snapshots, holdout_start)
    avg_order_values = stage(
        holdout.groupBy("is_business").agg(avg("prior_order_value").alias("typical"))
    )
    predictions = _predict_revenue(holdout, model, avg_order_values).select(
        "customer_id",
        "prior_revenue",
        col("next_revenue").alias("actual_revenue"),
        "predicted_revenue",
    )
    return publish_run(
        output,
        predictions,
        _compute_quality_metrics,
        model,
        order_values=avg_order_values,
    )


def score_customer_value(tables: SalesTables, run: ModelRun, day: date) -> DataFrame:
    """Return each customer's ``predicted_revenue`` for the 12 months starting on ``day``."""
    forecast = _predict_revenue(
        build_customer_snapshots(tables, [day]), run.model(), run.table("order_values")
    )
    return forecast.select("customer_id", "predicted_revenue")


def _predict_revenue(
    snapshots: DataFrame, model: PipelineModel, avg_order_values: DataFrame
) -> DataFrame:
    customer_avg = col("prior_order_value")
    order_count = col("prior_orders")
    segment_avg = coalesce("typical", customer_avg)
    order_value = (customer_avg * order_count + segment_avg * PRIOR_ORDERS) / (
        order_count + PRIOR_ORDERS
    )
    return (
        model.transform(snapshots)
        .join(avg_order_values, "is_business", "left")
        .withColumn("predicted_revenue", col("expected_orders") * order_value)
    )


def _compute_quality_metrics(predictions: DataFrame) -> DataFrame:
    predicted = col("predicted_revenue")
    actual = col("actual_revenue").cast("double")
    deciles = add_quantile_buckets(
        predictions, {"tenth": -predicted}, 10, ["customer_id"]
    )
    top_decile_revenue = F.sum(when(col("tenth") == 1, actual))
    return deciles.agg(
        count("*").alias("rows"),
        try_divide(top_decile_revenue, F.sum(actual)).alias("top_tenth_share"),
        try_divide(F.sum(predicted), F.sum(actual)).alias("predicted_over_actual"),
        avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
    )
