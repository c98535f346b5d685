"""Shared operator helpers for reading a corpus, building document keys and joining results back."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from salesvane.operators.joins import unique_column_name

# A word is a run of characters other than ASCII whitespace.
WORD_REGEX = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_REGEX)).cast("long")


def document_key() -> Column:
    """Return a compact key that identifies a document and sorts by its id.

    The text hash only distinguishes rows with the same id. The key is a struct and so is never
    null, which makes it a safe join key even when the id is null.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to the documents on ``key`` and add the columns from ``build_columns``.

    The callback receives the result row as a struct (null if unmatched), so its field names cannot
    collide with document columns. Texts are shuffled only if used downstream. Results are never
    broadcast: they grow with the corpus, and their arrays are far larger in memory than on disk.
    """
    key_col = unique_column_name("_key", docs)
    result_col = unique_column_name("_result", docs)
    packed_results = results.select(
        col("key").alias(key_col), struct("*").alias(result_col)
    ).hint("merge")
    joined = docs.withColumn(key_col, document_key()).join(
        packed_results, key_col, "left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it inside a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count - 1``, empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
