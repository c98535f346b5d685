"""Score documents with a suffix tree language model trained on the corpus.

Counts are exact and cover all training texts. The tree is built one level per pass over the corpus.
An n-gram can be frequent only if its prefix and suffix are, so all other n-grams are pruned before
counting, and each task pre-aggregates its counts before the shuffle.

Each level is a table that grows with the corpus. The most frequent entries are broadcast and the
rest are looked up with a shuffle, with identical results. Only a text's rare n-grams are shuffled.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    xxhash64,
)

from salesvane.functions.numbers import null_to_zero
from salesvane.llm.batches import (
    configure_arrow_batch_size,
    release_memory,
    iter_text_chunks,
    text_udf,
)
from salesvane.llm.documents import join_document_results, document_key
from salesvane.llm.entry_lookup import (
    ROWS_PER_BATCH,
    BucketedEntries,
    cast_entry_values,
    group_by_bucket,
    assign_buckets,
    rebatch_columns,
    bucket_entries,
    summed_entries,
)
from salesvane.llm.key_filter import KeyFilter
from salesvane.llm.suffix_tree import (
    DISCOUNT,
    END,
    ROOT_SMOOTHING,
    SCORE_TYPE,
    START,
    SUFFIX_DRAWS,
    SuffixTree,
    candidates,
    encode_symbols,
    hash_sequences,
)
from salesvane.operators.joins import find_hot_keys, salted_join
from salesvane.session import get_shuffle_partitions
from salesvane.sources.staging import (
    mark_materialized,
    drop_staged,
    self_contained,
    stage,
)

# Maximum number of entries to broadcast, at 24 bytes each.
COMMON_ENTRIES = 1_500_000

# Approximate number of values a task buffers before aggregating and emitting them.
_VALUES_AT_ONCE = 2_000_000

# N-grams are aggregated in buckets, with one bucket per this many corpus tokens.
_TOKENS_PER_BUCKET = 500_000

# A context that would exceed this fraction of a bucket is salted across all buckets to avoid skew.
_CROWDED_SHARE = 0.25

# Probabilities are summed in fixed point at this resolution, so sums do not depend on row order.
_UNIT = 2.0**-58


@dataclass(frozen=True)
class LanguageModel:
    """The broadcast ``tree``, plus the ``lift`` and ``gain`` of each ``key`` not stored in it."""

    rare_entries: DataFrame
    tree: SuffixTree


def fit_language_model(
    docs: DataFrame,
    max_context: int = 3,
    *,
    min_count: int = 4,
    min_divergence: float = 2.0,
    common_entries: int = COMMON_ENTRIES,
) -> LanguageModel:
    """Fit the model on all texts in full, tokenized as ASCII-lowercased words plus an end token.

    A context has up to ``max_context`` words. It stores the successors that follow it at least
    ``min_count`` times, regardless of corpus size, and is retained if it gains ``min_divergence``
    nats per successor. ``common_entries`` affects only speed and memory. A null or empty text is a
    single end token, and duplicate rows all count. An empty corpus gives every token probability 1.
    """
    if min_count < 1:
        raise ValueError("the least count is positive")
    symbol_counts = _count_symbols(docs)
    tokens, vocab_size = symbol_counts.agg(
        null_to_zero(F.sum("count")), F.count("*")
    ).first()
    # Additive smoothing reserves a single pseudocount for all out-of-vocabulary words.
    root_total = tokens + ROOT_SMOOTHING * (vocab_size + 1)
    root = symbol_counts.withColumn(
        "probability", (col("count") + ROOT_SMOOTHING) / root_total
    )
    entries = _build_model_entries(
        docs, root, tokens, max_context, min_count, min_divergence
    )
    drop_staged(symbol_counts)

    is_common = _top_count_condition(entries, common_entries)
    oov_log_prob = math.log10(ROOT_SMOOTHING / root_total)
    common_arrays = _collect_entry_arrays(entries.filter(is_common))
    tree = SuffixTree(
        tokens, oov_log_prob, max_context, KeyFilter.of(entries), *common_arrays
    )
    release_memory()
    return LanguageModel(mark_materialized(entries.filter(~is_common)), tree)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of each full text, and its per-token ``perplexity``.

    Also adds ``n_tokens``; ``n_known``, the number of tokens seen in training; and ``base_score``,
    the unigram score.

    A null or empty text is a single end token. Null ids are allowed, and duplicate rows get the
    same scores. Other columns pass through, and empty input gives an empty result.
    """

    def build_score_columns(result: Column) -> dict[str, Column]:
        score = result["root"] + result["gain"]
        return {
            "n_tokens": result["tokens"],
            "n_known": result["known"],
            "base_score": result["root"],
            "score": score,
            "perplexity": F.pow(10, -score / result["tokens"]),
        }

    return join_document_results(
        docs, _compute_log_probabilities(docs, model), build_score_columns
    )


@self_contained
def _compute_log_probabilities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the token counts and log probability terms for each document ``key``.

    A token may need one rare entry per n-gram order. Documents are therefore split into that many
    shards and processed sequentially, which caps disk usage at about one key per token.
    """
    spark = docs.sparkSession
    num_shards = model.tree.max_context + 1
    configure_arrow_batch_size(spark)
    broadcast_tree = spark.sparkContext.broadcast(model.tree)
    score_udf = text_udf(lambda texts: broadcast_tree.value.score(texts), SCORE_TYPE)
    keyed_docs = docs.select(document_key().alias("key"), "text")

    def score_with_tree(df: DataFrame) -> DataFrame:
        return df.select("key", score_udf("text").alias("walked")).select(
            "key", "walked.*"
        )

    if model.rare_entries.isEmpty():
        return score_with_tree(keyed_docs).drop("rare").dropDuplicates(["key"])
    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // num_shards,
    )
    entries = bucket_entries(model.rare_entries, num_tasks)
    shard_id = pmod(xxhash64("key"), lit(num_shards))
    shards = (
        keyed_docs.filter(shard_id == i).coalesce(num_tasks) for i in range(num_shards)
    )
    scored_shards = (
        _add_rare_entry_scores(score_with_tree(shard), entries) for shard in shards
    )
    return functools.reduce(DataFrame.union, scored_shards).dropDuplicates(["key"])


@self_contained
def _add_rare_entry_scores(walked: DataFrame, entries: BucketedEntries) -> DataFrame:
    """Add the contributions of rare words and n-grams to each document's partial tree scores."""
    walked = stage(walked.withColumn("row", monotonically_increasing_id()))
    rare_scores = summed_entries(walked.select("row", "rare"), entries)
    return (
        walked.drop("rare")
        .join(rare_scores.withColumnRenamed("gain", "rare_gain"), "row", "left")
        .select(
            "key",
            "tokens",
            (col("known") + null_to_zero(col("seen"))).alias("known"),
            (col("root") + null_to_zero(col("lift"))).alias("root"),
            (col("gain") + null_to_zero(col("rare_gain"))).alias("gain"),
        )
    )


@self_contained
def _build_model_entries(
    docs: DataFrame,
    root: DataFrame,
    tokens: int,
    max_context: int,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Build the model table: what each occurrence of a ``key`` adds to a text's log10 probability.

    A word's ``lift`` is its log probability relative to an out-of-vocabulary word. A context node's
    ``gain`` is its backoff weight, and a stored n-gram's is its own log correction minus that
    weight. A key that is both gets the sum. Decimals make totals independent of summation order.
    """
    buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession), tokens // _TOKENS_PER_BUCKET
    )
    # Every text has one start and one end token, so their counts are equal.
    start_counts = root.filter(col("key") == END).withColumn(
        "key", lit(START).cast("long")
    )
    ngrams = root.union(start_counts).filter(col("count") >= min_count)
    ngrams = ngrams.withColumn("suffix", lit(None).cast("long"))
    levels = []
    for length in range(1, max_context + 1):
        skewed = KeyFilter.of(
            ngrams.filter(col("count") > _CROWDED_SHARE * tokens / buckets)
        )
        counts = _count_sequences(
            docs, KeyFilter.of(ngrams), skewed, length, min_count, buckets
        )
        hot_keys = find_hot_keys(counts, ["context", "suffix"])
        ngrams = stage(_add_probabilities(counts, ngrams, hot_keys))
        drop_staged(counts)
        levels.append((ngrams, hot_keys["context"]))

    entries = root.select(
        "key", "count", log10(col("count") / ROOT_SMOOTHING + 1), lit(0.0)
    )
    entries = entries.toDF("key", "count", "lift", "gain")
    parents = None
    for level, hot_contexts in reversed(levels):
        nodes = stage(_select_context_nodes(level, parents, min_divergence))
        parents = nodes.select(col("parent").alias("context")).distinct()
        backoff_weights = nodes.select("context", "other_gain")
        successors = salted_join(
            level, backoff_weights, "context", "inner", hot_contexts, ["key"]
        )
        gain = (_successor_log_gain() - col("other_gain")).alias("gain")
        successors = stage(successors.select("key", "count", gain))
        drop_staged(level)
        entries = entries.union(successors.select("key", "count", lit(None), "gain"))
        entries = entries.union(
            nodes.select("context", "context_count", lit(None), "other_gain")
        )
    return entries.groupBy("key").agg(
        F.max("count").alias("count"),
        *(F.sum(name).cast("decimal(18, 14)").alias(name) for name in ("lift", "gain")),
    )


def _add_probabilities(
    counts: DataFrame, lower_order: DataFrame, hot_keys: dict
) -> DataFrame:
    """Add each n-gram's conditional ``probability`` and its lower-order estimate, ``by_suffix``."""
    suffixes = lower_order.select("key", "probability").toDF("suffix", "by_suffix")
    contexts = lower_order.select("key", "count", "suffix").toDF(
        "context", "context_count", "parent"
    )
    level = salted_join(
        counts, suffixes, "suffix", "inner", hot_keys["suffix"], ["key"]
    )
    level = salted_join(
        level, contexts, "context", "inner", hot_keys["context"], ["key"]
    )
    smoothed_count = col("count") - DISCOUNT + SUFFIX_DRAWS * col("by_suffix")
    return level.withColumn(
        "probability", smoothed_count / (col("context_count") + SUFFIX_DRAWS)
    )


def _select_context_nodes(
    level: DataFrame, parents: DataFrame | None, min_divergence: float
) -> DataFrame:
    """Return the contexts that pass the divergence test or are ``parents`` of longer nodes.

    A context passes if its log-likelihood gain (its count times the KL divergence from its suffix)
    exceeds ``min_divergence`` per stored successor. ``other_gain`` is its log10 backoff weight.
    """

    def fixed_point_sum(value: Column) -> Column:
        return F.sum(rint(value / _UNIT).cast("long")) * _UNIT

    probability = col("probability")
    count = F.max("context_count")
    backoff_mass = 1 - fixed_point_sum(probability)
    backoff_weight = log10(backoff_mass / (1 - fixed_point_sum(col("by_suffix"))))
    divergence = math.log(10) * (
        fixed_point_sum(probability * _successor_log_gain())
        + backoff_mass * backoff_weight
    )
    context_stats = level.groupBy("context").agg(
        count.alias("context_count"),
        F.max("parent").alias("parent"),
        backoff_weight.alias("other_gain"),
        (count * divergence > min_divergence * F.count("*")).alias("passed"),
    )
    if parents is None:
        return context_stats.filter("passed")
    required_contexts = parents.withColumn("needed", lit(True))
    return context_stats.join(required_contexts, "context", "left").filter(
        "passed OR needed"
    )


def _successor_log_gain() -> Column:
    return log10(col("probability") / col("by_suffix"))


@self_contained
def _count_symbols(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token in the corpus."""

    def extract_token_keys(texts: pa.Array) -> tuple[np.ndarray]:
        keys = encode_symbols(texts).keys
        return (keys[keys != START],)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (token_keys,) in rebatch_columns(
            map(extract_token_keys, iter_text_chunks(batches)), _VALUES_AT_ONCE
        ):
            keys, counts = np.unique(token_keys, return_counts=True)
            yield from pa.table({"key": keys, "count": counts}).to_batches(
                ROWS_PER_BATCH
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@self_contained
def _count_sequences(
    docs: DataFrame,
    frequent: KeyFilter,
    crowded: KeyFilter,
    length: int,
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Count the frequent n-grams whose ``context`` and ``suffix`` each have ``length`` symbols.

    Most n-grams occur once, so they are shuffled as one array per bucket rather than as rows.
    N-grams with the same context are adjacent, so the repeated context compresses well. They also
    go to the same bucket, unless the context is in ``crowded``, the filter of skewed contexts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngrams = map(
            functools.partial(candidates, frequent, length), iter_text_chunks(batches)
        )
        for contexts, suffixes in rebatch_columns(ngrams, _VALUES_AT_ONCE):
            yield from preaggregate_by_bucket(contexts, suffixes)

    def preaggregate_by_bucket(
        contexts: np.ndarray, suffixes: np.ndarray
    ) -> list[pa.RecordBatch]:
        bucket_ids = assign_buckets(
            contexts + suffixes * crowded.may_hold(contexts), buckets
        )
        # Sorting on the low bits only may leave equal n-grams nonadjacent. The final per-bucket
        # aggregation merges them.
        order = np.argsort(
            bucket_ids << 36 | (contexts & 0x3FFFF) << 18 | suffixes & 0x3FFFF
        )
        contexts = contexts[order]
        suffixes = suffixes[order]
        boundaries = np.diff(contexts, prepend=~contexts[:1]) | np.diff(
            suffixes, prepend=0
        )
        group_starts = np.flatnonzero(boundaries)
        return group_by_bucket(
            bucket_ids[order[group_starts]],
            context=contexts[group_starts],
            suffix=suffixes[group_starts],
            count=np.diff(group_starts, append=len(order)),
        )

    def count_bucket(partial_counts: pa.Table) -> pa.Table:
        columns = (
            partial_counts[name].combine_chunks()
            for name in ("context", "suffix", "count")
        )
        totals = _aggregate_sequence_counts(
            *(column.flatten().to_numpy() for column in columns)
        )
        return pa.table(totals).filter(totals["count"] >= min_count)

    bucket_schema = (
        "bucket int, context array<long>, suffix array<long>, count array<long>"
    )
    return (
        docs.select("text")
        .mapInArrow(count_partition, bucket_schema)
        .groupBy("bucket")
        .applyInArrow(count_bucket, "key long, context long, suffix long, count long")
    )


def _aggregate_sequence_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict:
    """Return the distinct n-grams with their total counts, sorted by unsigned key."""
    keys = hash_sequences(contexts, suffixes)
    order = np.argsort(keys.view(np.uint64))
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return {
        "key": keys[group_starts],
        "context": contexts[order[group_starts]],
        "suffix": suffixes[order[group_starts]],
        "count": np.add.reduceat(counts[order], group_starts),
    }


def _top_count_condition(entries: DataFrame, limit: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``limit`` of the most frequent entries."""
    count_bin = floor(4 * log2("count"))
    for bin_id, bin_size in sorted(
        entries.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= bin_size
        if limit < 0:
            return count_bin > bin_id
    return lit(True)


def _collect_entry_arrays(entries: DataFrame) -> list[np.ndarray]:
    """Collect the keys, lifts and gains to the driver as arrays sorted by key."""
    table = cast_entry_values(entries).toArrow().sort_by("key")
    return [column.to_numpy() for column in table.columns]
