"""Tests for the corpus pipeline on synthetic data. The toxic term is a made-up word."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from salesvane.llm.piece_model import PieceModel
from salesvane.llm.sentence_pieces import decode
from salesvane.sources.folders import exists
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = generate_text(1000, 60, 300)
    article = generate_text(1001, 300, 300)
    records = [
        (n, generate_text(n, 40, 300) + ("" if n % 4 else " you snarfwit"))
        for n in range(160)
    ]
    records += [(200, f"{passage}\nfirst"), (201, f"second\n{passage}"), (202, passage)]
    records += [(203, article), (204, f"{article} w1"), *EDGE_CASE_ROWS]
    documents(spark, records).write.parquet(f"{path}/documents.parquet")
    labels = spark.range(120).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_run_applies_every_stage(spark, folder, monkeypatch):
    inputs, schemas, files = {}, set(), []

    def spy_on_stage(name, stage_fn):
        def wrapper(spark, docs, sf_dir):
            inputs[name] = collect_and_check_rows(docs)
            schemas.add(tuple(docs.dtypes))
            files.append(docs.inputFiles()[0])
            return stage_fn(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    result = corpus_pipeline.run(spark, folder)
    assert len(schemas) == 1
    assert [exists(spark, file) for file in files] == [True, False, False, False, False]
    raw, non_toxic, trimmed, deduplicated, mixed = inputs.values()

    def get_doc_ids(records: list[dict]) -> set:
        return {row["doc_id"] for row in records}

    assert (
        get_doc_ids(raw) - get_doc_ids(non_toxic) == set(range(0, 160, 4))
        and len(non_toxic) == len(raw) - 40
    )
    assert get_doc_ids(non_toxic) - get_doc_ids(trimmed) == {202}
    assert [(r["text"], r["n_chars"]) for r in trimmed if r["doc_id"] == 201] == [
        ("second", 6)
    ]
    assert (
        get_doc_ids(trimmed) - get_doc_ids(deduplicated) == {204}
        and len(deduplicated) == len(trimmed) - 2
    )
    word_counts = [
        sum(len((row["text"] or "").split()) for row in records)
        for records in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=150)
    decoded = collect_and_check_rows(
        result.withColumn("text", decode(col("token_ids"), PieceModel.load()))
    )
    assert sorted(row["text"] for row in decoded) == sorted(
        row["text"] or "" for row in mixed
    )


def test_tokenize_round_trips_every_row(spark, folder):
    records = [(1, generate_text(1, 40)), *EDGE_CASE_ROWS]
    actual = collect_and_check_rows(
        corpus_pipeline.tokenize(spark, documents(spark, records), folder)
    )
    assert [row["round_trip"] for row in actual] == [True] * len(records)


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert (
            collect_and_check_rows(stage_fn(spark, documents(spark, []), folder)) == []
        )


def test_build_resumes_from_failed_stage(spark, folder, tmp_path, monkeypatch):
    calls = []

    def make_stage(name: str, condition: str):
        def filter_docs(spark, docs, sf_dir):
            calls.append(name)
            return docs.filter(condition)

        return name, filter_docs

    low_id_stage = make_stage("low", "doc_id BETWEEN 0 AND 5")
    failing_condition = "isnull(raise_error('lost'))"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [low_id_stage, make_stage("odd", failing_condition)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.build(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [low_id_stage, make_stage("odd", "doc_id % 2 = 1")]
    )
    result = corpus_pipeline.build(spark, folder, str(tmp_path))
    assert calls == ["low", "odd", "odd"]
    assert sorted(row["doc_id"] for row in collect_and_check_rows(result)) == [1, 3, 5]


def test_build_rejects_missing_or_changed_input(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    documents(spark, [(1, "a")]).write.parquet(f"{input_dir}/documents.parquet")
    with pytest.raises(FileNotFoundError, match="labels"):
        corpus_pipeline.build(spark, input_dir, output_dir)
    spark.sql("SELECT 1 AS doc_id, 0 AS toxic").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    corpus_pipeline.build(spark, input_dir, output_dir)
    documents(spark, [(2, "b")]).write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.build(spark, input_dir, output_dir)
