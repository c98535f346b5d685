"""Tests for the toxicity classifier on held-out texts. The toxic terms are made-up words."""

import numpy as np
import pyarrow as pa
import pytest

from salesvane.llm import queries, text_cnn
from salesvane.llm.documents import read_table
from salesvane.llm.toxicity import select_best_thresholds, classify_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    generate_text,
)
from tests.support import rows, get_sample_dir


def generate_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, 20, 300)} {phrase} {generate_text(-seed, 20, 300)}"


def labels(spark, records: list[tuple]):
    ids, toxic = zip(*records) if records else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "toxic": pa.array(toxic, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def test_classifies_unlabelled_and_edge_case_rows_by_text(as_if_large):
    records = [
        (n, generate_text_with_phrase(n + 1, "" if n % 4 else "you Snarfwit!"))
        for n in range(240)
    ]
    long_text = generate_text(1, 100_000, 300)
    records += [*EDGE_CASE_ROWS, (None, "snarfwit")]
    records += [(300, long_text), (301, f"{long_text} you “SNARFWITS”")]
    label_records = [(n, int(n % 4 == 0)) for n in range(160)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (777, 1),
    ]
    languages = [["en", "de", None][n % 3] for n in range(len(records) - 1)] + [
        "unlabelled"
    ]
    docs = documents(as_if_large, records, lang=languages)
    actual = collect_and_check_rows(
        classify_toxicity(docs, labels(as_if_large, label_records))
    )
    assert len(actual) == len(records)
    for row in actual:
        assert 0 <= row["score"] <= 1 and row["threshold"] == 0.5
        if row["doc_id"] is not None:
            assert row["rejected"] == ("snarfwit" in (row["text"] or "").lower()), row[
                "doc_id"
            ]


def test_wider_conv_filters_capture_word_order():
    phrases = ["snarf wit", "wit snarf", "", ""]
    texts = pa.array(
        [generate_text_with_phrase(n + 1, phrases[n % 4]) for n in range(600)]
    )
    toxic = np.arange(600) % 4 == 0
    model = text_cnn.train(texts[:400], toxic[:400].astype(int))
    assert np.mean((model.score(texts[400:]).to_numpy() >= 0.5) == toxic[400:]) > 0.97


def test_selects_separating_threshold_per_language(spark):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.72, 0),
        ("de", 0.9, 1),
        (None, 0.31, 1),
    ]
    scored_df = spark.createDataFrame(
        pa.table(list(zip(*cases * 20)), ["lang", "score", "label"])
    )
    assert dict(rows(select_best_thresholds(scored_df))) == {
        "en": 0.5,
        "de": 0.75,
        None: 0.3,
    }


@pytest.mark.parametrize(
    "listed", [[], EDGE_CASE_ROWS], ids=["no documents", "no labels"]
)
def test_rejects_nothing_without_training_data(spark, listed):
    actual = collect_and_check_rows(
        classify_toxicity(documents(spark, listed), labels(spark, []))
    )
    assert [row["rejected"] for row in actual] == [False] * len(listed)


def test_held_out_precision_and_recall(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    predicted, toxic = np.array(rows(labelled_df, "predicted", "toxic")).T
    assert (predicted & toxic).sum() > 0.9 * max(predicted.sum(), toxic.sum())
