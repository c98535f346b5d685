"""Score documents for toxicity and reject them using per-language thresholds.

The classifier is fitted on a bounded sample of the labelled documents. It then scores the full text
of every document within its partition, and thresholds are calibrated on all labelled documents.
Scores depend only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    octet_length,
    struct,
)

from salesvane.llm import text_cnn
from salesvane.llm.batches import configure_arrow_batch_size, release_memory, text_udf
from salesvane.llm.documents import document_key, text_or_empty
from salesvane.operators.joins import can_broadcast, skew_safe_join, unique_column_name
from salesvane.sources.staging import stage

# Per-label limits on the training sample: number of texts and total bytes of text.
MAX_SAMPLE_TEXTS = 10_000
MAX_SAMPLE_BYTES = 16 << 20

# Threshold grid searched for each language.
CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]
DEFAULT_THRESHOLD = 0.5

# Regularization penalty, in misclassifications per unit of distance from the default threshold.
_MISTAKES_PER_UNIT = 10


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, miss_cost: float = 1.0
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) and classify every document.

    Adds ``score``, from 0 to 1; the ``threshold`` for the document's ``lang``; and ``rejected``,
    which is true if the score is at or above the threshold.

    Null text is scored as empty. Label rows containing a null are ignored, and conflicting labels
    resolve to toxic. If there are no toxic examples, nothing is rejected. A null ``lang`` is treated
    as its own language, and languages without labels use a threshold of 0.5. Duplicate rows get the
    same result. Other columns pass through, and empty input gives an empty result.
    """
    labels = clean_labels(labels)
    model = fit_classifier(docs, labels)
    thresholds = calibrate_thresholds(docs, labels, model, miss_cost)
    join_key = unique_column_name("_language", docs)
    threshold_col = unique_column_name("_threshold", docs)
    docs_with_thresholds = skew_safe_join(
        docs.withColumn(join_key, struct(col("lang").alias("lang"))),
        thresholds.select(
            struct("lang").alias(join_key), col("threshold").alias(threshold_col)
        ),
        [join_key],
        "left",
        spread_by=["doc_id"],
    )
    return (
        add_toxicity_scores(docs_with_thresholds, model)
        .withColumn("threshold", coalesce(threshold_col, lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", col("score") >= col("threshold"))
        .drop(join_key, threshold_col)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Drop invalid labels and deduplicate to one ``label`` per ``doc_id``, preferring toxic."""
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    by_id = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    return stage(by_id.agg(F.max(col("toxic").cast("int")).alias("label")))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_texts: int = MAX_SAMPLE_TEXTS,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> text_cnn.TextCnn:
    """Fit the network on untruncated texts, sampled in hash order up to the per-label limits.

    ``labels`` must be the output of ``clean_labels``. Training is deterministic for the same inputs.
    """
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    labelled = stage(
        texts.select("key.*", octet_length("text").alias("bytes"))
        .join(labels, "doc_id")
        .filter(col("bytes") <= max_sample_bytes)
        .groupBy("label", "hash", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    label_samples = []
    for label in (0, 1):
        by_hash = labelled.filter(col("label") == label).orderBy("hash")
        candidates = by_hash.limit(max_sample_texts).toArrow()
        cutoff = np.searchsorted(
            np.cumsum(candidates["bytes"].to_numpy()), max_sample_bytes, side="right"
        )
        label_samples.append(candidates.slice(0, cutoff))
    sample_keys = docs.sparkSession.createDataFrame(pa.concat_tables(label_samples))
    sample_keys = sample_keys.select(struct("doc_id", "hash").alias("key"), "label")
    sample = (
        texts.join(broadcast(sample_keys), "key")
        .select("key.hash", "label", "text")
        .distinct()
    )
    model = _train_on_sample(sample.toArrow())
    release_memory()
    return model


def _train_on_sample(sample: pa.Table) -> text_cnn.TextCnn:
    sample = sample.sort_by([("hash", "ascending"), ("label", "ascending")])
    return text_cnn.train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def add_toxicity_scores(docs: DataFrame, model: text_cnn.TextCnn) -> DataFrame:
    """Add a ``score`` column by applying the fitted model to each document's full text."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", text_udf(model.score, "double")("text"))


def calibrate_thresholds(
    docs: DataFrame, labels: DataFrame, model: text_cnn.TextCnn, miss_cost: float = 1.0
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes misclassification cost on the labels."""
    docs = docs.select("doc_id", "lang", "text")
    # Prefilter only via broadcast: scoring unlabelled documents is cheaper than shuffling the texts.
    if can_broadcast(labels):
        docs = docs.join(labels, "doc_id", "left_semi")
    return select_best_thresholds(
        add_toxicity_scores(docs, model).join(labels, "doc_id"), miss_cost
    )


def select_best_thresholds(scored: DataFrame, miss_cost: float = 1.0) -> DataFrame:
    """Select each language's lowest-cost ``threshold`` from ``lang``, ``score`` and ``label`` rows.

    A false positive costs 1 and a false negative costs ``miss_cost``.
    """
    is_toxic = col("label") == 1
    score = col("score")
    candidates = [
        struct(
            (
                count_if(~is_toxic & (score >= threshold))
                + count_if(is_toxic & (score < threshold)) * float(miss_cost)
                + _MISTAKES_PER_UNIT * abs(threshold - DEFAULT_THRESHOLD)
            ).alias("cost"),
            lit(threshold).alias("threshold"),
        )
        for threshold in CANDIDATE_THRESHOLDS
    ]
    return scored.groupBy("lang").agg(
        least(*candidates)["threshold"].alias("threshold")
    )
