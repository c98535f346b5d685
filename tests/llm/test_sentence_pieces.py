"""Tests for the lattice encoder, checked against ``sentencepiece`` and brute-force segmentation."""

import itertools
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql.functions import col, size

from salesvane.llm import queries, sentence_pieces
from salesvane.llm.long_words import LongWordSegmenter
from salesvane.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel, decode_batch
from salesvane.llm.sentence_pieces import decode, encode_texts, segment_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    generate_text,
)
from tests.support import rows, get_sample_dir


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize(
    "common_word_bytes", [0, 3_000], ids=["all joined", "some joined"]
)
def test_token_ids_match_sentencepiece_and_round_trip(
    as_if_large, library, common_word_bytes
):
    model = PieceModel.load()
    rng = random.Random(common_word_bytes)
    pieces = model.pieces["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(150)]
    texts += [
        "".join(rng.choices("aabes  -=.\n\r\t0é語\U0001f9ea", k=40)) for _ in range(100)
    ]
    texts += ["no pieces: \x00 \u07ff \u0800 \uffff \U00010000 \U0010ffff"]
    texts += [f"x{char * count}y" for char in " -a" for count in range(1, 50)]
    texts += ["ab" * 1_500, "the" * 700, f"x{'-' * 30_001}y", " " * 5_003, "a" * 1_024]
    round_trip_only = ["a literal ▁ mark"]
    records = [
        *enumerate([*texts, *round_trip_only, generate_text(1, 100_000, 500)]),
        *EDGE_CASE_ROWS,
    ]
    encoded = encode_texts(documents(as_if_large, records), model, common_word_bytes)
    actual = collect_and_check_rows(
        encoded.withColumn("decoded", decode(col("token_ids"), model))
    )
    assert len(actual) == len(records)
    for row in actual:
        text = row["text"] or ""
        assert row["decoded"] == text
        assert text in round_trip_only or row["token_ids"] == library.encode(text), text


def test_long_word_segmenter_matches_sentencepiece(library):
    model, rng = PieceModel.load(), random.Random(2)
    pieces = model.pieces["piece"].to_pylist()
    alphabets = ["ACGT", "ab", " -=", "etaoinshr", "é語 e\U0001f9ea", pieces]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (1, 40, 5_000)
    ]
    words = pa.array([f" {text}" for text in texts])
    actual = LongWordSegmenter(model.pieces, model.byte_ids).segment(words)
    assert actual.to_pylist() == library.encode(texts)


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(1)
    pieces = [
        "".join(letters)
        for n in (1, 2, 3)
        for letters in itertools.product("ab", repeat=n)
    ]
    scores = {256 + i: -rng.uniform(1, 9) for i in range(len(pieces))}
    surfaces = [bytes([value]) for value in range(256)] + [
        piece.encode() for piece in pieces
    ]
    model = PieceModel.from_scores(surfaces, scores, list(range(256)), by_merges=False)

    def enumerate_segmentations(word: str) -> list[list[int]]:
        if word.startswith("é"):
            return [[0xC3, 0xA9, *rest] for rest in enumerate_segmentations(word[1:])]
        prefixes = [
            (256 + n, piece) for n, piece in enumerate(pieces) if word.startswith(piece)
        ]
        segmentations = [
            [n, *rest]
            for n, prefix in prefixes
            for rest in enumerate_segmentations(word[len(prefix) :])
        ]
        return segmentations or [[]]

    def score(ids: list[int]) -> float:
        return sum(scores.get(token_id, 0) for token_id in ids)

    words = {"".join(rng.choices("aaabbbé", k=rng.randint(1, 9))) for _ in range(200)}
    words = sorted(words)
    spark_rows = rows(
        segment_words(spark.createDataFrame(pa.table({"word": words})), model)
    )
    segmenter_ids = LongWordSegmenter(model.pieces, model.byte_ids).segment(
        pa.array(words)
    )
    for word, ids in [*spark_rows, *zip(words, segmenter_ids.to_pylist())]:
        assert ids in enumerate_segmentations(word)
        assert score(ids) == pytest.approx(
            max(map(score, enumerate_segmentations(word)))
        )


def test_viterbi_gets_one_row_per_character_regardless_of_match_count(
    spark, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_viterbi", lambda *args: size(args[-2]))
    monkeypatch.setattr(sentence_pieces, "_token_ids", lambda row_count, _: row_count)
    words = spark.createDataFrame(pa.table({"word": [" international", "-" * 40]}))
    assert sorted(rows(segment_words(words, PieceModel.load()), "ids")) == [
        (14,),
        (40,),
    ]


@pytest.mark.parametrize("by_merges", [True, False])
def test_piece_can_end_in_out_of_vocabulary_character(spark, by_merges):
    surfaces = [bytes([value]) for value in range(256)] + [b"aa", b"ax", b"a"]
    scores = {256: -1, 257: -30, 258: -40}
    model = PieceModel.from_scores(surfaces, scores, list(range(256)), by_merges)
    words = spark.createDataFrame(pa.table({"word": ["ax", "aax", "x"]}))
    assert dict(rows(segment_words(words, model))) == {
        "ax": [257],
        "aax": [256, 120],
        "x": [120],
    }


def test_decode_handles_null_special_and_invalid_ids(library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = pa.array(
        [None, [], [1, *hello_ids, 2], [None, -5, *hello_ids, 10**6], [lead_byte_id]]
    )
    texts = decode_batch(PieceModel.load().surfaces, id_lists).to_pylist()
    assert texts == ["", "", "hello", "hello", "�"]


def test_empty_input(spark):
    assert (
        collect_and_check_rows(encode_texts(documents(spark, []), PieceModel.load()))
        == []
    )


def test_query_matches_sentencepiece(spark, library):
    data_dir = get_sample_dir("sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    actual = rows(
        queries.tokenized_documents(spark, data_dir),
        "doc_id",
        "token_ids",
        "round_trip",
    )
    assert sorted(actual) == sorted(
        (d["doc_id"], library.encode(d["text"]), True) for d in docs
    )
