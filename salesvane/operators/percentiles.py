"""Exact, linearly interpolated percentiles.

Spark's ``percentile`` holds every distinct value in the memory of one task. This implementation
fetches only the two rows adjacent to each target position.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import DecimalType

from salesvane.functions.numbers import Number, exact
from salesvane.operators.joins import add_scalar_columns
from salesvane.operators.ranges import RangeSorter


def _compute_percentiles(
    sorter: RangeSorter,
    metric: str,
    percentiles: Mapping[str, Number],
    tiebreak: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    if not all(0 <= p <= 1 for p in percentiles.values()):
        raise ValueError(
            f"percentiles lie from 0 to 1, not {list(percentiles.values())}"
        )

    def target_position(p: Number, total: Column) -> Column:
        return (total - 1) * exact(p)

    def is_adjacent_to_target(first: Column, last: Column, total: Column) -> Column:
        targets = (target_position(p, total) for p in percentiles.values())
        return reduce(
            operator.or_, ((pos > first - 1) & (pos < last + 1) for pos in targets)
        )

    row_weight = when(isnull(metric), 0).otherwise(col(weight) if weight else 1)
    adjacent_df = sorter.pick([metric, *tiebreak], is_adjacent_to_target, row_weight)

    # Interpolate decimals as decimals, so a value exactly on a threshold compares as equal.
    data_type = sorter.rows.schema[metric].dataType
    use_decimal = isinstance(data_type, DecimalType) and data_type.scale <= 8
    value = col(metric).cast("decimal(28,8)" if use_decimal else "double")

    def interpolate(p: Number) -> Column:
        pos = target_position(p, col("_total"))
        lower = F.max(when(col("_first") <= pos, value))
        upper = F.min(when(col("_last") >= pos, value))
        return (lower + (upper - lower) * F.max(pos % 1)).cast("double")

    return adjacent_df.groupBy(*sorter.by).agg(
        *(interpolate(p).alias(name) for name, p in percentiles.items())
    )


def exact_percentiles(
    df: DataFrame,
    metric: str,
    percentiles: Mapping[str, Number],
    tiebreak: Sequence[str] = (),
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with each named percentile, taken at position ``p * (count - 1)``.

    Nulls are ignored, and each row counts ``weight`` times. ``tiebreak`` does not affect the
    result; it allows a heavily skewed value to be split across tasks.
    """
    return _compute_percentiles(
        RangeSorter(df, by), metric, percentiles, tiebreak, weight
    )


def add_percentile_thresholds(
    df: DataFrame,
    thresholds: Mapping[str, Mapping[str, Number]],
    tiebreak: Sequence[str] = (),
    population_df: DataFrame | None = None,
) -> DataFrame:
    """Add global percentiles to every row, specified as ``{metric: {output column: p}}``.

    The percentiles are computed over ``population_df``, which defaults to ``df``.
    """
    sorter = RangeSorter(df if population_df is None else population_df)
    result_df = sorter.rows if population_df is None else df
    for metric, percentiles in thresholds.items():
        result_df = add_scalar_columns(
            result_df, _compute_percentiles(sorter, metric, percentiles, tiebreak)
        )
    return result_df
