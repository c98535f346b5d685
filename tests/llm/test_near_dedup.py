"""Tests for near-duplicate detection, checked against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from salesvane.llm import queries
from salesvane.llm.minmax import MinMaxHasher, find_candidate_pairs
from salesvane.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_documents_sql,
    collect_and_check_rows,
    documents,
    generate_text,
)
from tests.support import get_sample_dir

HASHER = MinMaxHasher(shingle_words=3, threshold=0.85)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))
    }


def is_near_duplicate(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 85 * len(a | b)


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def test_connected_components_match_brute_force(as_if_large):
    base = generate_text(1, 200)
    passage = generate_text(2, 100)
    boundary_words = generate_text(3, 102).split()
    texts = [mutate_text(base, seed, seed % 5 + 1) for seed in range(40)] + [
        base.upper()
    ] * 30
    texts += itertools.accumulate(
        range(8), lambda t, n: mutate_text(t, n, 4), initial=generate_text(4, 200)
    )
    texts += [f"{passage} {generate_text(100 + n, 6 + n)}" for n in range(30)]
    texts += [" ".join(boundary_words[:count]) for count in (102, 87, 74)] + [
        "two texts",
        "TWO\ntexts",
    ]
    random.Random(5).shuffle(texts)
    records = [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]

    shingle_sets = {row: shingles(row[1]) for row in records}
    components = {row: {row} for row in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        if is_near_duplicate(shingle_sets[a], shingle_sets[b]):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )

    actual = collect_and_check_rows(
        find_near_duplicates(documents(as_if_large, records), HASHER, block_rows=8)
    )
    assert len(actual) == len(records)
    for row in actual:
        key = row["doc_id"], row["text"]
        min_doc_id = min(
            (doc_id for doc_id, _ in components[key] if doc_id is not None),
            default=None,
        )
        assert (row["n_shingles"], row["component_id"]) == (
            len(shingle_sets[key]),
            min_doc_id,
        )
        assert row["kept"] == (row["doc_id"] == min_doc_id)


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHasher(shingle_words=3, threshold=0.5)
    text = generate_text(1, 3_000)
    texts = [text, mutate_text(text, 1, 300)]
    a, b = map(shingles, texts)
    matches = np.equal(*map(hasher.signature, hasher.shingle_hashes(pa.array(texts))))
    assert matches.mean(axis=0) == pytest.approx(
        [len(a & b) / len(a | b)] * 2, abs=0.03
    )


def test_long_text_is_not_truncated():
    text = generate_text(1, 200_000)
    sizes = HASHER.sign(pa.array([text])).field("size").to_pylist()
    variants = pa.array(
        [mutate_text(text, 1, 100), f"{text} {generate_text(2, 40_000)}"]
    )
    assert sizes == [len(shingles(text))]
    assert HASHER.confirm(pa.array([text, text]), variants).to_pylist() == [True, False]


def test_tile_candidates_cover_all_edges_and_spanning_forest_has_linear_size():
    texts = [
        mutate_text(generate_text(1, 250 + n % 20), n, n % 6 + 1) for n in range(60)
    ]
    shingle_sets = list(map(shingles, texts))
    columns = {
        "node": range(60),
        "component": range(60),
        "size": list(map(len, shingle_sets)),
    }
    single_block = dict.fromkeys(["block", "low", "high"], [0] * 60)
    tile = pa.table(
        {**columns, **single_block, "bitmap": HASHER.bitmaps(pa.array(texts))}
    )
    edges = {
        (b, a)
        for a, b in itertools.combinations(range(60), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    }
    candidates = set(
        zip(*find_candidate_pairs(tile, HASHER.threshold, False).to_pydict().values())
    )
    assert edges <= candidates and len(candidates) < 1.3 * len(edges)
    assert len(find_candidate_pairs(tile, HASHER.threshold, True)) < 60 < len(edges)


def test_empty_input(spark):
    assert collect_and_check_rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_documents_sql(
        queries.near_copies(spark, data_dir), data_dir, queries.NEAR_COPIES_SQL
    )
