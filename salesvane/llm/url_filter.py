"""Point-in-time filtering of captured URLs against a versioned blocklist and allowlist.

Each list entry blocks, allows or removes a pattern from a given time. Entries are converted to
validity intervals, each ending at the pattern's next entry, and every capture is matched to the
intervals containing its fetch time. A site blocked in June therefore keeps its pages from May, and
filtering the same crawl years later gives the same result.

The as-of join runs a distributed sort of intervals and captures by pattern and time. A running count
of interval starts identifies the single candidate interval for each capture and pattern, so the join
does not fan out however often a pattern has changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from salesvane.operators.joins import skew_safe_join, unique_column_name
from salesvane.operators.ranges import RangeSorter
from salesvane.sources.staging import mark_materialized, self_contained, stage

# Valid actions in ascending precedence, which breaks ties for the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Extracts the host and path of a URL. The scheme is optional.
_URL_REGEX = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:@\[\]]++)(?::\d*+)?+(?:(/[^\s?#]*+)|[?#]|\s*+$)"
)


def parse_url_parts(url: Column) -> list[Column]:
    """Parse a URL into arrays of lowercased host ``labels`` and path ``segments``.

    The scheme, user, port, query and fragment are dropped. An invalid URL has no labels.
    """

    def split_non_empty(text: Column, separator: str) -> Column:
        return array_remove(split(text, separator), "")

    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_REGEX, group) for group in (1, 2)
    )
    return [
        split_non_empty(lower(host), r"\.").alias("labels"),
        split_non_empty(path, "/").alias("segments"),
    ]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries of ``pattern``, ``action`` and ``effective_at`` into validity intervals.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for a pattern's latest entry.
    Entries with a null, an unknown action or a pattern without a host are ignored.
    """
    precedence = array_position(lit(list(ACTIONS)), col("action")).cast("int")
    changes = (
        entries.select(
            *parse_url_parts(col("pattern")), "effective_at", precedence.alias("rank")
        )
        .filter((size("labels") > 0) & isnotnull("effective_at") & (col("rank") > 0))
        .groupBy(
            _format_pattern(col("labels"), col("segments")).alias("pattern"),
            col("effective_at").alias("valid_from"),
        )
        .agg(element_at(lit(list(ACTIONS)), F.max("rank")).alias("action"))
    )
    numbered = _add_running_total(changes, ["pattern", "valid_from"], lit(1))
    next_changes = numbered.selectExpr(
        "pattern", "turn - 1 AS turn", "valid_from AS valid_to"
    )
    rules = numbered.filter(col("action") != "remove")
    return rules.join(next_changes, ["pattern", "turn"], "left").drop("turn")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture's ``url`` against the list ``entries`` as of its ``fetched_at``.

    A pattern such as ``example.com/forum`` matches that host and its subdomains, and that path and
    its subpaths. Among the patterns in effect, the longest host wins, then the longest path. Adds
    the matching ``rule``, its effective time as ``rule_since``, a ``verdict`` and ``kept``.
    Captures that are ``allowed`` or ``unlisted`` are kept, and ``blocked`` ones are not.

    A null or malformed URL is ``invalid``, and a capture with no fetch time is ``undated``; neither
    is kept. Duplicate rows get the same verdict, and an empty list blocks nothing. Other columns
    pass through, and empty input gives an empty result. Both time columns should have the same type.
    """
    capture_col = unique_column_name("_capture", captures)
    rule_col = unique_column_name("_rule", captures)
    capture_key = struct(col("url").alias("url"), col("fetched_at").alias("fetched_at"))
    rules = _find_most_specific_rules(
        captures.select(capture_key.alias("capture")), entries
    )
    captures_with_rules = skew_safe_join(
        captures.withColumn(capture_col, capture_key),
        rules.toDF(capture_col, rule_col),
        [capture_col],
        "left",
    )
    rule, (labels, _) = col(rule_col), parse_url_parts(col("url"))
    verdict = (
        when(rule["action"] == "block", "blocked")
        .when(rule["action"] == "allow", "allowed")
        .when(size(labels) == 0, "invalid")
        .when(isnull("fetched_at"), "undated")
        .otherwise("unlisted")
    )
    return (
        captures_with_rules.withColumns(
            {"rule": rule["pattern"], "rule_since": rule["valid_from"]}
        )
        .withColumn("verdict", verdict)
        .withColumn("kept", col("verdict").isin("allowed", "unlisted"))
        .drop(capture_col, rule_col)
    )


@self_contained
def _find_most_specific_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific ``rule`` in effect for each distinct ``capture`` that has a match."""
    intervals = stage(build_validity_intervals(entries))
    dated_captures = captures.filter(isnotnull("capture.fetched_at")).distinct()
    listed_patterns = intervals.select("pattern").distinct()
    probes = _expand_candidate_patterns(stage(dated_captures), listed_patterns)
    probes = skew_safe_join(
        probes, listed_patterns, ["pattern"], "left_semi", spread_by=["capture"]
    )
    rule = struct("labels", "segments", "pattern", "action", "valid_from")
    return (
        _join_as_of(probes, intervals).groupBy("capture").agg(F.max(rule).alias("rule"))
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner join each probe to the interval of its pattern that contains its fetch time."""
    is_probe = isnotnull("capture")
    event_time = coalesce("capture.fetched_at", "valid_from")
    timeline = _add_running_total(
        intervals.unionByName(probes, allowMissingColumns=True),
        ["pattern", event_time, is_probe, xxhash64("capture")],
        (~is_probe).cast("int"),
    )
    probe_rows = timeline.filter(is_probe).select(*probes.columns, "turn")
    interval_rows = mark_materialized(
        timeline.filter(~is_probe).select(*intervals.columns, "turn")
    )
    not_expired = isnull("valid_to") | (col("capture.fetched_at") < col("valid_to"))
    return skew_safe_join(
        probe_rows, interval_rows, ["pattern", "turn"], "inner", ["capture"]
    ).filter(not_expired)


def _add_running_total(
    df: DataFrame, order_by: list[Column | str], amount: Column
) -> DataFrame:
    """Add ``turn``, the running total of ``amount`` over all rows in ``order_by`` order."""
    with_totals = RangeSorter(df, always_spread=True).running_totals(
        order_by, {"turn": amount}
    )
    return stage(with_totals.drop("turn_total"))


def _expand_candidate_patterns(
    captures: DataFrame, listed_patterns: DataFrame
) -> DataFrame:
    """Explode each capture into the patterns that could match it, up to the maximum listed depth."""
    max_depths = (
        coalesce(F.max(size(part)), lit(0)) for part in parse_url_parts(col("pattern"))
    )
    max_labels, max_segments = listed_patterns.agg(*max_depths).first()
    host, path = col("host"), col("path")
    num_labels = col("labels")
    num_segments = col("segments")
    pattern = _format_pattern(
        F.slice(host, -num_labels, num_labels), F.slice(path, 1, num_segments)
    )

    def explode_depths(parts: Column, max_depth: int) -> Column:
        return explode(sequence(lit(0), least(size(parts), lit(max_depth))))

    return (
        captures.select("capture", *parse_url_parts(col("capture.url")))
        .toDF("capture", "host", "path")
        .withColumn("labels", explode_depths(host, max_labels))
        .filter(num_labels > 0)
        .withColumn("segments", explode_depths(path, max_segments))
        .select("capture", "labels", "segments", pattern.alias("pattern"))
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
