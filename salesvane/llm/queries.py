"""Ready-to-run corpus queries, each taking a SparkSession and the folder containing the tables.

Each query runs one operator with fixed parameters and output columns. Where the result can be
expressed in SQL, an adjacent constant holds a DuckDB reference query, which is not meant to scale.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from salesvane.llm import mixing
from salesvane.llm.batches import text_udf
from salesvane.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from salesvane.llm.documents import read_table
from salesvane.llm.exact_dedup import find_exact_duplicates
from salesvane.llm.language_model import fit_language_model, score_texts
from salesvane.llm.line_dedup import remove_repeated_runs
from salesvane.llm.minmax import MinMaxHasher
from salesvane.llm.near_dedup import find_near_duplicates
from salesvane.llm.piece_model import PieceModel
from salesvane.llm.sentence_pieces import encode_texts
from salesvane.llm.toxicity import classify_toxicity

# Standard mix: weights are assigned to sources round-robin, with a budget of 1.5x the corpus words.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the held-out fold of ``num_folds``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def build_standard_mix(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add each document's size and the number of times it is sampled in the standard mix."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    sized_df = mixing.add_size_and_quality(docs)
    return mixing.mix_sources(
        sized_df, weights, BUDGET_SHARE, MAX_EPOCHS, keep_text=keep_text
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_texts(
        read_table(spark, folder, "documents"), PieceModel.load(), verify=True
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "round_trip")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of three lines or fifty words from each text."""
    cleaned_df = remove_repeated_runs(read_table(spark, folder, "documents"))
    return cleaned_df.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed")
    )


TEXTS_WITHOUT_REPEATS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), runs AS (
    SELECT doc_id, min(number) AS first, max(number) AS last,
        string_agg(line, chr(10) ORDER BY number) AS content
    FROM filled, range(1, 4) lengths(length), range(3) steps(step)
    WHERE step < length
    GROUP BY doc_id, place - step, length
    HAVING count(*) = length AND (length = 3 OR sum(words) >= 50)
), repeats AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS gone FROM repeats
), rewritten AS (
    SELECT doc_id, count(gone) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rewritten USING (doc_id)"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix and its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed_df = build_standard_mix(docs, keep_text=False)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its lowercased text."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text.lower()).hexdigest() for text in encoded], pa.string()
        )

    docs = read_table(spark, folder, "documents")
    grouped_df = find_exact_duplicates(
        docs.withColumn("text_sha256", text_udf(hash_texts, "string")("text"))
    )
    return grouped_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)"""


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 3-word shingles at Jaccard 0.85."""
    hasher = MinMaxHasher(shingle_words=3, threshold=0.85)
    grouped_df = find_near_duplicates(read_table(spark, folder, "documents"), hasher)
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_COPIES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingle
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS ours, b.doc_id AS theirs FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, theirs FROM reached JOIN links ON other = ours
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training.

    ``predicted`` uses a threshold of 0.5, and ``rejected`` uses the per-language threshold.
    """
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out(5))
    return classify_toxicity(
        read_table(spark, folder, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text with a suffix tree language model trained on 90% of the documents."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches.

    A strong span covers the full match, so for an assignment it starts at the variable name.
    """
    strong_kinds = [pattern.kind for pattern in CREDENTIAL_PATTERNS if pattern.strong]

    def to_output_span(span: Column) -> Column:
        kind = span["kind"]
        start = when(kind.isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        pattern_order = array_position(
            lit([pattern.kind for pattern in CREDENTIAL_PATTERNS]), kind
        )
        return struct(
            start.alias("start"),
            pattern_order,
            kind.alias("kind"),
            span["end"].alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    scanned_df = find_credentials(read_table(spark, folder, "documents"))
    return scanned_df.withColumn(
        "spans", sort_array(transform("spans", to_output_span))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
