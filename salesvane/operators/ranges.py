"""Exact row positions in a sort order, without moving a whole table or group to one partition.

A window without ``partitionBy`` runs in a single task, and one partitioned by territory sends the
largest territory to a single task. This module range-partitions the sort order at sampled keys
instead. A row's position is the row count of earlier ranges plus its position within its own range.
Sampling affects only how balanced the ranges are, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from salesvane.functions.numbers import ColumnOrName, as_column, null_to_zero
from salesvane.session import get_rows_per_task, get_shuffle_partitions
from salesvane.sources.staging import stage

# Ranges are hash-partitioned across tasks, so each task needs several for the load to balance.
RANGES_PER_TASK = 8

# Together these bound the sample, the list of split points and the table of range sizes.
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 16

# A predicate on the zero-based positions ``first`` to ``last`` out of ``total`` positions.
RangePredicate = Callable[[Column, Column, Column], Column]


def build_sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine the columns into a struct that sorts by each in ascending order, nulls first."""
    return struct(
        *(as_column(column).alias(f"part{i}") for i, column in enumerate(columns))
    )


class RangeSorter:
    """Stages a DataFrame and computes ranks and running totals within the ``by`` groups.

    Sort order is ascending with nulls first; negate a numeric column to sort descending. End the
    order with unique tiebreak columns so that a run of equal values can span several ranges.
    Small inputs are sorted in one task, unless ``always_spread`` forces range partitioning.
    """

    def __init__(
        self, df: DataFrame, by: Sequence[str] = (), always_spread: bool = False
    ):
        self.rows = stage(df)
        self.by = list(by)
        if self.by:
            sizes_df = self.rows.groupBy(*self.by).agg(count("*").alias("_size"))
            stats_df = sizes_df.agg(
                count("*"), null_to_zero(F.sum("_size")), null_to_zero(F.max("_size"))
            )
            self._group_count, self.row_count, max_group_size = stats_df.first()
        else:
            self._group_count = 1
            self.row_count = max_group_size = self.rows.count()
        rows_per_task = get_rows_per_task(df.sparkSession)
        self.fits_one_task = max_group_size <= rows_per_task
        num_tasks = math.ceil(self.row_count / rows_per_task)
        if always_spread and self.row_count:
            self.fits_one_task = False
            num_tasks = max(num_tasks, get_shuffle_partitions(df.sparkSession))
        self._range_count = min(num_tasks * RANGES_PER_TASK, MAX_RANGES)

    def running_totals(
        self, order_by: Sequence[ColumnOrName], amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Add each amount's inclusive cumulative sum, and its group total as ``<name>_total``."""
        return self._accumulate(order_by, amounts, lambda ranges_df: ranges_df)

    def pick(
        self,
        order_by: Sequence[ColumnOrName],
        predicate: RangePredicate,
        weight: Column | None = None,
    ) -> DataFrame:
        """Return the rows whose positions match ``predicate``, sorting only the matching ranges.

        Each row spans ``weight`` positions, returned as ``_first`` to ``_last`` out of ``_total``.
        """

        def filter_spans(spans_df: DataFrame, size: Column) -> DataFrame:
            end = col("_end")
            bounds = {
                "_first": end - size,
                "_last": end - 1,
                "_total": col("_end_total"),
            }
            return spans_df.withColumns(bounds).filter(predicate(*map(col, bounds)))

        def filter_ranges(ranges_df: DataFrame) -> DataFrame:
            return filter_spans(ranges_df, col("_end_size"))

        size = lit(1) if weight is None else weight
        return filter_spans(
            self._accumulate(order_by, {"_end": size}, filter_ranges), size
        )

    def rows_below(self, metrics: Mapping[str, ColumnOrName]) -> DataFrame:
        """Add, per metric, the number of rows in the group with a strictly lower value."""
        result_df = self.rows
        for name, metric in metrics.items():
            if self.fits_one_task:
                rank = F.rank().over(Window.partitionBy(*self.by).orderBy(metric))
                result_df = result_df.withColumn(name, rank.cast("long") - 1)
                continue
            # A value too frequent for one task is almost certainly a split point. Its rows tie, so
            # they need not be co-located: they get their own cell, salted across many tasks.
            assign_cells = self._placer([metric], isolate_points=True)
            offsets_df = self._range_totals(assign_cells(self.rows), {"_rows": lit(1)})
            salt = when(
                col("_cell._range") % 2 == 1,
                pmod(xxhash64(*self.rows.columns), self._range_count),
            )
            rank = F.rank().over(Window.partitionBy("_cell", salt).orderBy(metric))
            result_df = (
                assign_cells(result_df)
                .join(self._small_side(offsets_df), "_cell")
                .select(
                    *result_df.columns, (col("_rows_offset") + rank - 1).alias(name)
                )
            )
        return result_df

    def _accumulate(
        self,
        order_by: Sequence[ColumnOrName],
        amounts: Mapping[str, Column],
        filter_ranges: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        def cumulative_sum(amount: Column, *partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*order_by)
            return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))

        sums = {}
        if self.fits_one_task:
            for name, amount in amounts.items():
                sums[name] = cumulative_sum(amount, *self.by)
                sums[f"{name}_total"] = F.sum(amount).over(Window.partitionBy(*self.by))
            return self.rows.withColumns(sums)

        assigned_df = self._placer(order_by)(self.rows)
        ranges_df = self._small_side(
            filter_ranges(self._range_totals(assigned_df, amounts))
        )
        for name, amount in amounts.items():
            sums[name] = col(f"{name}_offset") + cumulative_sum(amount, "_cell")
            sums[f"{name}_total"] = col(f"{name}_total")
        sum_cols = (column.alias(name) for name, column in sums.items())
        return assigned_df.join(ranges_df, "_cell").select(
            *self.rows.columns, *sum_cols
        )

    def _small_side(self, cells_df: DataFrame) -> DataFrame:
        """Broadcast ``cells_df`` if it is small: it has one row per range plus one per group."""
        return broadcast(cells_df) if self._group_count <= MAX_RANGES else cells_df

    def _range_totals(
        self, assigned_df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """Return each amount's subtotal, offset, cumulative sum and group total for every cell."""
        sizes_df = assigned_df.groupBy("_cell").agg(
            *(F.sum(amount).alias(f"{name}_size") for name, amount in amounts.items())
        )
        group_window = Window.partitionBy(*(col("_cell")[column] for column in self.by))
        columns = {}
        for name in amounts:
            size = col(f"{name}_size")
            columns[name] = F.sum(size).over(group_window.orderBy("_cell._range"))
            columns[f"{name}_offset"] = columns[name] - size
            columns[f"{name}_total"] = F.sum(size).over(group_window)
        return sizes_df.withColumns(columns)

    def _placer(
        self, order_by: Sequence[ColumnOrName], isolate_points: bool = False
    ) -> Callable[[DataFrame], DataFrame]:
        """Sample split points and return a transform that adds ``_cell``: a row's group and range.

        The split points are embedded as literals, so all tasks and retries see the same ones. With
        ``isolate_points``, rows equal to a split point get their own odd-numbered range.
        """
        sort_cols = [*self.by, *order_by]
        sort_key = build_sort_key([*sort_cols, lit(0)])
        bounds = [
            build_sort_key([*sort_cols, lit(side)])
            for side in ((-1, 1) if isolate_points else (0,))
        ]
        fraction = min(1.0, self._range_count * SAMPLES_PER_RANGE / self.row_count)
        sample_df = self.rows.sample(fraction=fraction, seed=0).select(
            array(*bounds).alias("edges")
        )
        sorted_bounds = sort_array(collect_list("edges"))
        evenly_spaced = F.filter(
            sorted_bounds, lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0
        )
        distinct_bounds = F.filter(
            "spaced", lambda point, i: ~point.eqNullSafe(get("spaced", i - 1))
        )
        split_points = (
            sample_df.agg(evenly_spaced.alias("spaced"))
            .select(transform(flatten(distinct_bounds), lambda point: to_json(point)))
            .first()[0]
        )

        def assign_cells(df: DataFrame) -> DataFrame:
            indexed_df = add_range_index(df.withColumn("_key", sort_key), split_points)
            # A struct makes the join null-safe for null groups. Exploding a single-element array
            # stops the optimizer from inlining the whole binary search into the join condition.
            cell = explode(array(struct(*self.by, "_range")))
            return indexed_df.select(*df.columns, cell.alias("_cell"))

        return assign_cells


def add_range_index(df: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Add ``_range``: the number of sorted, JSON-encoded split points at or below ``_key``.

    The binary search is unrolled into one projection per step so that it uses code generation.
    A loop written with ``aggregate`` would be interpreted, and many times slower.
    """
    points_schema = ArrayType(df.schema["_key"].dataType)
    df = df.withColumn("_range", lit(0))
    for level in reversed(range(len(split_points).bit_length())):
        midpoints = split_points[2**level - 1 :: 2 ** (level + 1)]
        midpoint = get(
            from_json(lit(f"[{','.join(midpoints)}]"), points_schema), "_range"
        )
        in_upper_half = null_to_zero((midpoint <= col("_key")).cast("int"))
        df = df.withColumn("_range", col("_range") * 2 + in_upper_half)
    return df
