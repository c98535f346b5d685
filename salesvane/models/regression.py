"""Training and evaluation of the generalised linear models that predict customer behaviour."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from salesvane.operators.ranges import RangeSorter
from salesvane.sources.staging import cached

RIDGE_PENALTY = 1e-4


def fit_regression(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: Literal["binomial", "poisson"],
    prediction_col: str,
) -> PipelineModel:
    """Fit a GLM that writes a probability or an expected count to ``prediction_col``.

    Iteratively reweighted least squares needs under ten scans, each reduced to one small matrix.
    """
    # One all-zero pseudo-observation per label (0 and 1) keeps the coefficients finite when the
    # training data is small or contains a single class.
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double"), *(lit(0.0) for _ in feature_cols)
    )
    train = examples.select(
        col(label_col).cast("double").alias("label"), *feature_cols
    ).union(prior)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-3, predictionCol=prediction_col
    )
    with cached(assembler.transform(train).select("label", "features")) as vectors:
        return PipelineModel([assembler, regression.fit(vectors)])


def classification_quality(
    predictions: DataFrame, outcome: str, probability: str
) -> DataFrame:
    """Return one row with the row count, ROC AUC, and predicted and actual positive rates."""
    score_counts = predictions.groupBy(probability).agg(
        count_if(outcome).alias("yes"),
        count_if(~col(outcome)).alias("no"),
        F.sum(probability).alias("expected"),
    )
    ranked = RangeSorter(score_counts).running_totals(
        [probability], {"no_so_far": col("no")}
    )
    negatives_below = col("no_so_far") - col("no") / 2
    n_pos = F.sum("yes").cast("double")
    n_neg = F.sum("no").cast("double")
    return ranked.withColumn("outranked", negatives_below).agg(
        (n_pos + n_neg).cast("long").alias("rows"),
        try_divide(F.sum(col("yes") * col("outranked")), n_pos * n_neg).alias(
            "area_under_roc"
        ),
        (F.sum("expected") / (n_pos + n_neg)).alias("predicted_rate"),
        (n_pos / (n_pos + n_neg)).alias("actual_rate"),
    )
