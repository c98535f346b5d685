"""Resample the sources of a corpus to match target mixture weights.

Each source gets a word budget. The source is repeated for as many full epochs as fit, and the
remainder is a weighted sample without replacement (Efraimidis and Spirakis, "Weighted Random
Sampling with a Reservoir", 2006): each document's sampling key is an exponential variate divided by
its quality, and documents are selected in key order until their sizes sum to the remainder.

To avoid sorting a whole source in one task, keys are binned into narrow cells. Cumulative cell
sizes identify the cell where the budget runs out, and only that cell is sorted. This yields one
cutoff key per source, which documents are compared against in place. Only built-in Spark
expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salesvane.llm.documents import document_key, index_range, text_or_empty, word_count
from salesvane.operators.joins import (
    skew_safe_join,
    unique_column_name,
    add_scalar_columns,
)
from salesvane.operators.ranges import RangeSorter
from salesvane.session import get_shuffle_partitions
from salesvane.sources.staging import mark_materialized, self_contained, stage

# Quality is clamped to this range so that every sampling key is finite.
_LOWEST_QUALITY, _HIGHEST_QUALITY = 1e-30, 1e30


def add_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` in words, and a heuristic ``quality`` for corpora without a better score.

    Quality starts at 1 and doubles for each prose signal: at least fifty words, a typical mean
    word length, and terminal punctuation.
    """
    text, size = text_or_empty(), col("size")
    signals = [
        size >= 50,
        (size > 0) & octet_length(text).between(4 * size, 11 * size),
        text.endswith(".") | text.endswith("!") | text.endswith("?"),
    ]
    quality = F.pow(2, sum(signal.cast("int") for signal in signals))
    return docs.withColumn("size", word_count(text)).withColumn("quality", quality)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    sorter = RangeSorter(docs.select("source").distinct())
    ranked = sorter.running_totals([isnull("source"), "source"], {"rank": lit(1)})
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Compute each document's copy count in the mix from its ``source``, ``size`` and ``quality``.

    A budget of ``budget_share`` times the corpus size is split across sources by their ``weight``
    in ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Adds ``source_size``, ``target``, ``copies`` and ``taken`` (copies
    times size). Sampling is deterministic, and each source is within half a document of its target.
    With ``keep_text=False``, ``text`` is dropped and the texts are read once instead of twice.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    the highest weight is used if a source has several. A null or negative size counts as 0, and
    documents without a positive quality are sampled last. Rows with the same id and text all count
    and are sampled together. Other columns pass through, and empty input gives an empty result.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and at least one epoch is needed"
        )
    source_key = struct(col("source").alias("name"))
    size = greatest(col("size").cast("long"), lit(0))
    draw_col = unique_column_name("_draw", docs)
    keyed_docs = docs.withColumn(
        draw_col, _draw(seed, get_shuffle_partitions(docs.sparkSession))
    )
    draw = col(draw_col)
    sampling_cols = [source_key.alias("source"), draw.alias("draw"), size.alias("size")]
    if keep_text:
        draws = keyed_docs.select(*sampling_cols)
    else:
        keyed_docs = stage(keyed_docs.drop("text"))
        draws = mark_materialized(keyed_docs.select(*sampling_cols))
    weights = (
        weights.filter(nanvl("weight", lit(0.0)) > 0)
        .groupBy(source_key.alias("source"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    plans = _plan_source_sampling(draws, weights, budget_share, max_epochs)

    join_col = unique_column_name("_source", docs)
    plan_col = unique_column_name("_plan", docs)
    docs_with_plan = skew_safe_join(
        keyed_docs.withColumn(join_col, source_key),
        plans.select(col("source").alias(join_col), struct("*").alias(plan_col)),
        [join_col],
        spread_by=["doc_id"],
    )
    plan = col(plan_col)
    copies = plan["epochs"] + ((plan["rest"] > 0) & (draw <= plan["last_draw"])).cast(
        "int"
    )
    output_cols = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    mixed = docs_with_plan.withColumns(output_cols).withColumn(
        "taken", col("copies") * size
    )
    return mixed.drop(draw_col, join_col, plan_col)


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch``."""
    return mixed.withColumn("epoch", explode(index_range(col("copies"))))


def _draw(seed: int, cells_per_unit: int) -> Column:
    """Return a struct of a document's histogram ``cell`` and its log-scale sampling ``key``.

    The log key's density is below 0.37 for any qualities, so a cell's expected fraction of a source
    is at most ``0.37 / cells_per_unit``. Cells affect only load balancing, not the sample.
    """
    random_bits = shiftrightunsigned(xxhash64(lit(seed), document_key()), 12)
    exponential = -log((random_bits + 0.5) / 2.0**52)
    quality = nanvl(col("quality").cast("double"), lit(0.0))
    quality = least(greatest(quality, lit(_LOWEST_QUALITY)), lit(_HIGHEST_QUALITY))
    log_key = log(exponential / quality)
    return struct(floor(log_key * cells_per_unit).alias("cell"), log_key.alias("key"))


@self_contained
def _plan_source_sampling(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Split each source's target into full ``epochs`` and a ``rest`` with cutoff ``last_draw``."""
    draws = stage(draws).select("source", "draw.*", "size")
    cell_sizes = draws.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    sources = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_source_targets(
        sources.join(weights, "source", "left"), budget_share, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remainder = col("target") - epochs * col("source_size")
    budgets = stage(targets.withColumns({"epochs": epochs, "rest": remainder}))

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")

    boundary_cells = (
        cell_sizes.join(budgets, "source")
        .withColumn("room", col("rest") - sum_preceding_sizes("cell"))
        .filter("room >= 0 AND room < size")
        .select("source", "cell", "room")
    )
    # Include the document that crosses the budget if at least half of it fits.
    cutoffs = (
        skew_safe_join(draws, boundary_cells, ["source", "cell"], spread_by=["key"])
        .groupBy("source", "cell", "room", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", sum_preceding_sizes("key") + col("size") / 2 <= col("room"))
        .groupBy("source", "cell")
        .agg(F.max(when(col("fits"), col("key"))).alias("key"))
        .select("source", struct("cell", "key").alias("last_draw"))
    )
    return budgets.join(cutoffs, "source", "left")


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, subject to source capacity, using non-iterative water-filling.

    Sources saturate in order of capacity per unit of weight. Assuming that all sources before a
    given one are saturated gives a candidate level (words per unit of weight); the true level is
    the maximum of these.
    """
    sources = sources.fillna({"weight": 0.0})
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    cumulative = RangeSorter(sources).running_totals(
        [try_divide(capacity, weight), "source.name"],
        {
            "words": col("source_size"),
            "full": when(weight > 0, capacity).otherwise(0),
            "weights": weight,
        },
    )
    remaining_budget = budget_share * col("words_total") - (col("full") - capacity)
    remaining_weight = col("weights_total") - col("weights") + weight
    level = cumulative.filter(weight > 0).agg(
        F.max(remaining_budget / remaining_weight).alias("level")
    )
    target = least(capacity.cast("double"), coalesce("level", lit(0.0)) * weight)
    return add_scalar_columns(sources, level).select(
        "source", "source_size", target.alias("target")
    )
