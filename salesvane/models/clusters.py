"""K-means customer segmentation on recency, frequency and revenue."""

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log, log1p, row_number

from salesvane.functions.dates import calendar_months_between
from salesvane.models.store import ModelRun, publish_run
from salesvane.plans.customers import compute_customer_totals
from salesvane.sources.staging import stage
from salesvane.sources.tables import SalesTables

_METRIC_COLUMNS = ["months_since_last_order", "order_count", "total_revenue"]
_FEATURE_COLUMNS = ["months_since_last_order", "log_orders", "log_revenue"]


def fit_customer_clusters(
    tables: SalesTables, as_of: date, output: str, clusters: int = 6, seed: int = 1
) -> ModelRun:
    """Fit clusters, numbered from 1 by ascending mean revenue, and save the scaler and centroids.

    If every feature is constant, all customers are assigned to cluster 1 and no model is saved.
    """
    customers = stage(_build_features(tables, as_of))
    customer_count, *has_variance = customers.agg(
        count("*"), *(F.min(feature) < F.max(feature) for feature in _FEATURE_COLUMNS)
    ).first()
    if not any(has_variance):
        single_cluster = customers.select(
            "customer_id", *_METRIC_COLUMNS, lit(1).cast("long").alias("cluster")
        )
        return publish_run(
            output, single_cluster, partial(_compute_quality_metrics, unexplained=0.0)
        )

    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="raw")
    assembled = assembler.transform(customers)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        assembled
    )
    kmeans = KMeans(k=clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="centre")
    kmeans_model = kmeans.fit(scaler.transform(assembled))
    model = PipelineModel([assembler, scaler, kmeans_model])

    assigned = model.transform(customers)
    cluster_mapping = stage(
        assigned.groupBy("centre")
        .agg(avg("total_revenue").alias("mean_revenue"))
        .withColumn(
            "cluster", row_number().over(Window.orderBy("mean_revenue", "centre"))
        )
    )
    # Scaling gives each non-constant feature a sample variance of 1.
    total_sum_squares = (customer_count - 1) * sum(has_variance)
    metrics_fn = partial(
        _compute_quality_metrics,
        unexplained=kmeans_model.summary.trainingCost / total_sum_squares,
    )
    return publish_run(
        output,
        _relabel_clusters(assigned, cluster_mapping),
        metrics_fn,
        model,
        numbering=cluster_mapping,
    )


def score_customer_clusters(
    tables: SalesTables, run: ModelRun, as_of: date
) -> DataFrame:
    """Assign customers, including new ones, to the clusters from a previous run."""
    return _relabel_clusters(
        run.model().transform(_build_features(tables, as_of)), run.table("numbering")
    )


def _build_features(tables: SalesTables, as_of: date) -> DataFrame:
    clipped_revenue = greatest(col("total_revenue").cast("double"), lit(0.0))
    return compute_customer_totals(tables).select(
        "customer_id",
        calendar_months_between("last_order_date", as_of).alias(
            "months_since_last_order"
        ),
        "order_count",
        "total_revenue",
        log("order_count").alias("log_orders"),
        log1p(clipped_revenue).alias("log_revenue"),
    )


def _relabel_clusters(assigned: DataFrame, cluster_mapping: DataFrame) -> DataFrame:
    cluster = col("cluster").cast("long")
    return assigned.join(cluster_mapping, "centre").select(
        "customer_id", *_METRIC_COLUMNS, cluster
    )


def _compute_quality_metrics(assigned: DataFrame, unexplained: float) -> DataFrame:
    return assigned.agg(
        count("*").alias("rows"),
        F.max("cluster").alias("clusters"),
        lit(unexplained).alias("unexplained_variance"),
    )
