"""Key range filters for data skipping in Parquet tables."""

import functools
import operator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, shiftright

# Keys are grouped into about 2 ** _BUCKET_BITS buckets, then merged into at most this many ranges.
MAX_KEY_RANGES = 32
_BUCKET_BITS = 12


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate on the integer ``key`` column that covers all its values in ``keys_df``.

    The predicate is a short list of ranges, so it may also match other keys. Spark pushes it down
    to the Parquet reader, which skips non-matching files, row groups and pages when the table is
    sorted by that key.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key, max(0, (max_key - min_key).bit_length() - _BUCKET_BITS))
    bucket_bounds_df = (
        keys_df.filter(isnotnull(key)).groupBy(bucket).agg(F.min(key), F.max(key))
    )
    bucket_bounds = sorted(row[1:] for row in bucket_bounds_df.collect())
    gaps = [
        (prev[1], curr[0])
        for prev, curr in pairwise(bucket_bounds)
        if curr[0] > prev[1] + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_KEY_RANGES - 1]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    predicates = (
        col(key).between(lower, upper)
        for lower, upper in zip(bounds[::2], bounds[1::2])
    )
    return functools.reduce(operator.or_, predicates)
