"""Join operators for skewed keys and large inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from salesvane.session import get_rows_per_task, get_shuffle_partitions
from salesvane.sources.staging import stage

BLOCK_ROWS = 512

# Only keys above this share of the table are salted, so a column has at most 200 hot keys. They are
# detected from a sample of this many rows. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.005
HOT_KEY_SAMPLE = 50_000

# A task in a large join handles many keys, so its row budget is this multiple of the per-key limit.
KEY_LOADS_PER_TASK = 5

# Maps each hot key to its number of salt buckets.
HotKeys = dict[int, int]


def add_scalar_columns(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    scalar_struct = scalars_df.select(struct(*scalars_df.columns)).scalar()
    return df.withColumn("_scalars", scalar_struct).select(*df.columns, "_scalars.*")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def estimate_join_partitions(
    facts: DataFrame, dimension: DataFrame, key: str
) -> int | None:
    """Return a partition count that bounds fact rows per task, or ``None`` to let Spark decide.

    AQE sizes partitions by compressed bytes, but narrow fact rows take over ten times that space
    in a sort. Broadcast and bucketed joins return ``None`` to avoid introducing a shuffle.
    """
    if can_broadcast(dimension.select(key)) or _is_bucketed(facts, key):
        return None
    spark = facts.sparkSession
    num_partitions = math.ceil(
        facts.count() / (KEY_LOADS_PER_TASK * get_rows_per_task(spark))
    )
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def _is_bucketed(df: DataFrame, key: str) -> bool:
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    return partitioning.startswith(f"hashpartitioning({key}#")


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, HotKeys]:
    """Return the hot keys of each integer column, with the number of salt buckets each needs."""
    hot_keys = {column: {} for column in columns}
    row_count = df.count()
    rows_per_task = get_rows_per_task(df.sparkSession)
    if row_count <= rows_per_task:
        return hot_keys
    fraction = min(1.0, HOT_KEY_SAMPLE / row_count)
    hot_keys_df = (
        df.sample(fraction=fraction, seed=0)
        .select(posexplode(array(*columns)).alias("column", "key"))
        .filter(isnotnull("key"))
        .groupBy("column", "key")
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") > max(rows_per_task, row_count * HOT_KEY_SHARE))
    )
    max_salts = 4 * get_shuffle_partitions(df.sparkSession)
    for column_index, key, key_rows in hot_keys_df.collect():
        hot_keys[columns[column_index]][key] = min(
            4 * math.ceil(key_rows / rows_per_task), max_salts
        )
    return hot_keys


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Only the dimension rows of hot keys are replicated. A fact row's salt is a hash of its
    ``spread_by`` columns and its source partition ID, so even exact duplicates are spread out. The
    salt is deterministic and independent of row order, so task retries route rows identically.

    Inner and left joins use at least ``tasks`` partitions; see ``estimate_join_partitions``.
    """
    return _join_in_lanes(
        facts, dimension, [key], how, col(key), hot_keys, spread_by, tasks
    )


def skew_safe_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a ``salted_join`` on keys of any type, detecting hot keys automatically.

    The dimension is staged to get an accurate size. If it is too large to broadcast, the join keys
    of ``facts`` are counted and sampled, so they should be cheap to read. Each join key must have
    the same data type on both sides.
    """
    dimension = stage(dimension)
    key_hash, hot_key_hashes = xxhash64(*keys), {}
    if not can_broadcast(dimension):
        hot_key_hashes = find_hot_keys(facts.select(key_hash.alias("slot")), ["slot"])[
            "slot"
        ]
    return _join_in_lanes(
        facts, dimension, keys, how, key_hash, hot_key_hashes, spread_by
    )


def _join_in_lanes(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    slot: Column,
    hot_slots: HotKeys,
    spread_by: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Join on ``keys`` plus a salt. ``slot`` is the integer lookup key into ``hot_slots``."""

    def repartition_and_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        # Spark would push a semi or anti join below the repartition, causing a second shuffle.
        if tasks and not how.endswith(("semi", "anti")):
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, list(on), how)

    if not hot_slots:
        return repartition_and_join(facts, dimension, *keys)
    salt_col = unique_column_name("_lane", facts, dimension)
    salt_counts = map_from_arrays(lit(list(hot_slots)), lit(list(hot_slots.values())))
    num_salts = coalesce(
        try_element_at(salt_counts.cast("map<long,int>"), slot), lit(1)
    )
    salted_df = facts.withColumn(
        salt_col, pmod(F.hash(*spread_by, spark_partition_id()), num_salts)
    )
    replicated_df = dimension.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return repartition_and_join(salted_df, replicated_df, *keys, salt_col).drop(
        salt_col
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    block_rows: int = BLOCK_ROWS,
    min_tasks: int = 1,
) -> DataFrame:
    """Run an inner join on keys that are skewed on both sides. Each side is read twice.

    AQE splits partitions by input size, so it misses keys where a few megabytes of input produce
    billions of output rows. Each side of such a key is hashed into blocks of about ``block_rows``
    rows, and each pair of blocks (a tile) gets its own join key.
    """
    is_left = col("_is_left")
    skewed_keys_df = stage(
        left.select(key, lit(True).alias("_is_left"))
        .union(right.select(key, lit(False)))
        .groupBy(key)
        .agg(
            ceil(count_if(is_left) / block_rows).alias("_left_blocks"),
            ceil(count_if(~is_left) / block_rows).alias("_right_blocks"),
        )
        .filter(greatest("_left_blocks", "_right_blocks") > 1)
    )
    tile_keys = [key, "_left", "_right"]
    # An explicit count stops AQE from coalescing small partitions that produce a large output.
    num_partitions = max(min_tasks, get_shuffle_partitions(left.sparkSession))

    def block_count(side: str) -> Column:
        return greatest(f"{side}_blocks", lit(1))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = pmod(xxhash64(*df.columns), block_count(side))
        other_block_ids = sequence(lit(0), block_count(other_side) - 1)
        return (
            df.join(skewed_keys_df, key, "left")
            .select(
                *df.columns,
                block_id.alias(side),
                explode(other_block_ids).alias(other_side),
            )
            .repartition(num_partitions, *tile_keys)
            .hint("merge")
        )

    joined_df = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), tile_keys
    )
    return joined_df.drop("_left", "_right")
