"""Deduplicate repeated runs of lines using winnowing.

The method follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003), with lines in place of k-grams.

1. A *window* is the shortest run starting at a given line that meets the minimum length. Its
   minimum line hash is a fingerprint. Every qualifying run contains a full window, so all its
   occurrences are guaranteed to have a fingerprint at the same offset.
2. The fingerprinted positions (*seeds*) are joined on fingerprint. Unmatched seeds are dropped.
3. The remaining seeds are extended in both directions and grouped by extension hash. This compares
   each position with all earlier ones without generating pairs, however common its line is.
4. All but the earliest occurrence of an extension are removed. Extensions of neighbouring
   fingerprints overlap, so together they cover a repeated run of any length.

Only built-in Spark expressions are used, and the search shuffles hashes rather than text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from salesvane.llm.documents import (
    join_document_results,
    document_key,
    bind_once,
    index_range,
    word_count,
)
from salesvane.operators.joins import skew_safe_join
from salesvane.sources.staging import self_contained, stage

_LINE_PADDING = " \t\v\f\r"


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length of a removable run. Reaching either ``lines`` or ``words`` is enough."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if min(self.lines, self.words) < 1:
            raise ValueError("a run needs at least one line and one word")

    def reached_by(self, run: Column) -> Column:
        """Return whether an array of hashed lines meets the minimum length."""
        num_words = aggregate(
            run, lit(0).cast("long"), lambda acc, line: acc + line["words"]
        )
        return (size(run) >= self.lines) | (num_words >= self.words)


def remove_repeated_runs(
    docs: DataFrame, length: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove from ``text`` every run of lines that meets ``length`` and has an earlier occurrence.

    Occurrences are ordered by document id, then by starting line. Lines are split on line feeds and
    compared with surrounding whitespace trimmed. Blank lines neither count towards a run nor break
    it, and are removed only inside a removed run. ``removed_lines`` lists the zero-based numbers of
    the removed lines.

    Every row is returned. A null text stays null, and a text with all lines removed becomes empty.
    Null ids sort first. Rows with the same id and text are not treated as duplicates of each
    other. Other columns pass through, and empty input gives an empty result.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        def drop_repeated_lines(lines: Column) -> Column:
            retained_indices = array_except(index_range(size(lines)), result["lines"])
            return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

        deduped_text = when(
            result.isNotNull(), bind_once(split("text", "\n"), drop_repeated_lines)
        )
        return {
            "text": deduped_text.otherwise(col("text")),
            "removed_lines": coalesce(result["lines"], array()),
        }

    return join_document_results(
        docs, _find_repeated_lines(docs, length), build_output_columns
    )


@self_contained
def _find_repeated_lines(docs: DataFrame, length: MinRunLength) -> DataFrame:
    """Return the ``key`` of each affected document and the numbers of the ``lines`` to remove."""
    seeds = stage(winnow(docs, length))
    duplicate_fingerprints = (
        seeds.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    matched_seeds = skew_safe_join(
        seeds, duplicate_fingerprints, ["fingerprint"], "left_semi", spread_by=["key"]
    )

    runs = stage(_extend_seeds(matched_seeds, length))
    join_keys = ["fingerprint", "run"]
    position = struct("key", "first")
    duplicate_runs = (
        runs.groupBy(*join_keys)
        .agg(F.min(position).alias("earliest"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return (
        skew_safe_join(runs, duplicate_runs, join_keys, spread_by=["key", "first"])
        .filter(position > col("earliest"))
        .select("key", explode(sequence("first", "last")).alias("line"))
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )


def winnow(docs: DataFrame, length: MinRunLength) -> DataFrame:
    """Return one seed row per line that has the minimum hash in a window.

    ``around`` holds the line and its neighbours, and ``centre`` is its index in that array. No
    wider context is needed, because a longer run is covered by its ``length.lines``-line sub-runs.
    """

    def select_seeds(lines: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            runs = [
                F.slice(lines, start + 1, count) for count in range(1, length.lines + 1)
            ]
            window = coalesce(
                *(when(length.reached_by(run), run["hash"]) for run in runs)
            )
            min_pos = bind_once(
                window, lambda hashes: array_position(hashes, array_min(hashes))
            )
            return (start + min_pos - 1).cast("int")

        def build_seed(index: Column) -> Column:
            centre = least(index, lit(length.lines - 1))
            return struct(
                lines[index]["hash"].alias("fingerprint"),
                F.slice(lines, index - centre + 1, centre + length.lines).alias(
                    "around"
                ),
                centre.alias("centre"),
            )

        min_indices = transform(index_range(size(lines)), window_argmin)
        return transform(array_distinct(array_compact(min_indices)), build_seed)

    seeds = bind_once(_hash_lines(col("text")), select_seeds)
    return docs.select(document_key().alias("key"), "text").select("key", inline(seeds))


def _hash_lines(text: Column) -> Column:
    """Hash the non-blank lines. A second hash guards against collisions at trillions of lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            F.hash(line).alias("check"),
            word_count(line).alias("words"),
        )

    trimmed = transform(split(text, "\n"), lambda line: trim(line, lit(_LINE_PADDING)))
    return F.filter(transform(trimmed, hash_line), lambda line: line["words"] > 0)


def _extend_seeds(seeds: DataFrame, length: MinRunLength) -> DataFrame:
    """Return the hash and ``first`` and ``last`` line of each qualifying run containing a seed."""
    centre = col("centre")
    candidate_runs = [
        when(
            (centre >= preceding) & (centre + following < size("around")),
            F.slice("around", centre - preceding + 1, preceding + following + 1),
        )
        for preceding in range(length.lines)
        for following in range(length.lines - preceding)
    ]
    extensions = F.filter(array_compact(array(*candidate_runs)), length.reached_by)
    return seeds.select(
        "key", "fingerprint", explode(extensions).alias("lines")
    ).select(
        "key",
        "fingerprint",
        xxhash64("lines.hash", "lines.check").alias("run"),
        array_min("lines.number").alias("first"),
        array_max("lines.number").alias("last"),
    )
