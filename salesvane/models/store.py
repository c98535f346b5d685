"""Versioned storage for a training run's model, predictions and quality metrics."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from salesvane.sources import folders
from salesvane.sources.staging import mark_materialized

logger = logging.getLogger(__name__)


class ModelRun:
    """The latest completed run in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = folders.get_latest_version_path(spark, output)

    def table(self, name: str) -> DataFrame:
        """Read a table written by the run."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def predictions(self) -> DataFrame:
        """Read the predictions, with actual values where available."""
        return self.table("predictions")

    def quality(self) -> dict[str, float | None]:
        """Return the run's quality metrics, keyed by name."""
        return self.table("quality").first().asDict()

    def model(self) -> PipelineModel:
        """Load the fitted MLlib model."""
        return PipelineModel.load(f"{self.path}/model")


def publish_run(
    output: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    model: PipelineModel | None = None,
    **parameter_tables: DataFrame,
) -> ModelRun:
    """Write a run as a new version of ``output`` and log its quality metrics.

    ``evaluate`` aggregates the saved predictions into one row of metrics. ``parameter_tables`` are
    additional tables of learned parameters.
    """
    spark = predictions.sparkSession
    with folders.publish_version(spark, output) as staging_path:
        for name, table in {"predictions": predictions, **parameter_tables}.items():
            table.write.parquet(f"{staging_path}/{name}")
        saved = spark.read.schema(predictions.schema).parquet(
            f"{staging_path}/predictions"
        )
        evaluate(mark_materialized(saved)).write.parquet(f"{staging_path}/quality")
        if model is not None:
            model.save(f"{staging_path}/model")
    run = ModelRun(spark, output)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", run.path, run.quality())
    return run
