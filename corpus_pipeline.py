"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns, including extra ones, and every stage
returns an empty DataFrame for empty input.

When run as a script, it persists each stage to an output folder so an interrupted run can resume.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, struct, when

from salesvane.llm.documents import read_table
from salesvane.llm.line_dedup import remove_repeated_runs
from salesvane.llm.mixing import explode_epochs
from salesvane.llm.near_dedup import drop_near_duplicates
from salesvane.llm.piece_model import PieceModel
from salesvane.llm.queries import build_standard_mix
from salesvane.llm.sentence_pieces import encode_texts
from salesvane.llm.toxicity import classify_toxicity
from salesvane.session import build_session
from salesvane.sources import folders
from salesvane.sources.staging import drop_staged, self_contained


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` flags as toxic for their language.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    classified = classify_toxicity(_pack_row_with_inputs(docs, "lang"), labels)
    return classified.filter(~col("rejected")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate sequences of lines and update ``n_chars``.

    Documents that become blank are dropped. Those that were already null or empty are kept.
    """
    metadata = struct(*(docs[f"`{name}`"] for name in docs.columns if name != "text"))
    cleaned = remove_repeated_runs(docs.select("doc_id", "text", metadata.alias("row")))
    is_changed = size("removed_lines") > 0
    length = when(is_changed, F.length("text")).otherwise(col("row.n_chars"))
    return (
        cleaned.filter(~is_changed | col("text").rlike(r"\S"))
        .withColumn("row", col("row").withField("n_chars", length))
        .select("text", "row.*")
        .select(*(f"`{name}`" for name in docs.columns))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of texts that share 80% of their five-word shingles.

    Texts with no words never match other texts and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, meets its target.

    A document sampled twice produces two rows with the same id.
    """
    return explode_epochs(
        build_standard_mix(_pack_row_with_inputs(docs, "source"))
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids. Null or empty text yields no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the original text.
    """
    encoded = encode_texts(docs, PieceModel.load(), verify=True)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each checkpoint once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, function in STAGES:
        previous_docs = docs
        docs = _apply_stage(docs, function, sf_dir)
        drop_staged(previous_docs)
    return docs


def build(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Run all stages like ``run``, but persist each one to ``<output>/<number>-<name>``.

    A rerun skips completed stages. Raises ``ValueError`` if the input tables have changed since
    the first run, because the completed stages would be stale.
    """
    _check_input_manifest(spark, folder, output)
    docs = read_table(spark, folder, "documents")
    for stage_number, (name, function) in enumerate(STAGES, 1):
        path = f"{output}/{stage_number}-{name}"
        if not folders.exists(spark, path):
            with folders.publish(spark, path) as temp_path:
                function(spark, docs, folder).write.parquet(temp_path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Build a training mix from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="gets one Parquet folder per stage")
    args = parser.parse_args(argv)
    training_mix = build(build_session(), args.folder, args.output)
    row_count, token_count = training_mix.agg(count("*"), F.sum("n_tokens")).first()
    print(f"{row_count:,} documents, {token_count or 0:,} tokens")


def _check_input_manifest(spark: SparkSession, folder: str, output: str) -> None:
    """Record input sizes and modification times on the first run, and verify them on reruns."""
    paths = [f"{folder}/{name}.parquet" for name in ("documents", "labels")]
    signatures = [folders.get_path_signature(spark, path) for path in paths]
    if None in signatures:
        raise FileNotFoundError(paths[signatures.index(None)])
    manifest_path = f"{output}/_input"
    if not folders.exists(spark, manifest_path):
        with folders.publish(spark, manifest_path) as temp_path:
            folders.write_text(spark, temp_path, str(signatures))
    elif folders.read_text(spark, manifest_path) != str(signatures):
        raise ValueError(f"{output} was begun from other input; choose a new folder")


@self_contained
def _apply_stage(docs: DataFrame, function, sf_dir: str) -> DataFrame:
    return function(docs.sparkSession, docs, sf_dir)


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, plus the full ``row`` as a struct its outputs can't overwrite."""
    return docs.select("doc_id", "text", *input_cols, struct("*").alias("row"))


if __name__ == "__main__":
    main()
