"""Tests for source mixing: independently computed targets and sample statistics."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from salesvane.llm import queries
from salesvane.llm.mixing import mix_sources, explode_epochs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    generate_text,
)
from tests.support import rows, get_sample_dir


def compute_redistributed_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped,
        )
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(actual: list[dict]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in actual:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = compute_redistributed_targets(sizes)
    for row in actual:
        source = row["source"]
        epochs = targets[source] // max(sizes[source], 1)
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["copies"] in (epochs, min(epochs + 1, 2))
        assert row["taken"] == row["copies"] * row["size"]
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 1e-6
        )


def test_meets_targets_with_edge_cases_and_skewed_source(as_if_large):
    records = [(n, generate_text(n, 20 + n % 40)) for n in range(300)] + [
        (300, generate_text(0, 100_000))
    ]
    sources = [
        ["hot", "hot", "Z", "é", "\U0001f600", "￿", None][n % 7] for n in range(301)
    ]
    records = records + EDGE_CASE_ROWS
    sources = sources + ["wordless"] * 4 + [None] * (len(EDGE_CASE_ROWS) - 4)
    actual = collect_and_check_rows(
        queries.build_standard_mix(documents(as_if_large, records, source=sources))
    )
    assert len(actual) == len(records)
    assert all(
        row["size"] == len((row["text"] or "").encode().split()) for row in actual
    )
    assert_meets_targets(actual)


def test_dropping_text_does_not_affect_sampling(spark):
    records = [(n, generate_text(n, 20 + n % 40)) for n in range(100)] + EDGE_CASE_ROWS
    docs = documents(
        spark, records, source=[["a", "b", None][n % 3] for n in range(len(records))]
    )
    with_text = collect_and_check_rows(queries.build_standard_mix(docs).drop("text"))
    without_text = collect_and_check_rows(
        queries.build_standard_mix(docs, keep_text=False)
    )
    assert sorted(map(repr, without_text)) == sorted(map(repr, with_text))


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, settings):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id < 9000, 'web', 'unwanted') AS source",
        "1 AS size",
        "array(1, 3, null)[int(id % 3)] AS quality",
    )
    weights = spark.sql(
        "VALUES ('web', 1), ('absent', 9), ('unwanted', null) AS (source, weight)"
    )

    def sample(df):
        return sorted(
            rows(explode_epochs(mix_sources(df, weights, 0.05)), "doc_id", "quality")
        )

    sampled = sample(docs)
    counts_by_quality = Counter(quality for _, quality in sampled)
    assert len(sampled) == 600 and counts_by_quality[None] == 0
    assert 2.2 < counts_by_quality[3] / counts_by_quality[1] < 3.6
    with settings({"spark.sql.shuffle.partitions": 3}):
        assert sample(docs.orderBy(desc("doc_id"))) == sampled


@pytest.mark.parametrize("keep_text", [True, False])
def test_empty_input(spark, keep_text):
    assert (
        collect_and_check_rows(
            explode_epochs(queries.build_standard_mix(documents(spark, []), keep_text))
        )
        == []
    )


def test_query_meets_targets(spark):
    assert_meets_targets(
        queries.source_mix(spark, get_sample_dir("sf0.01")).toArrow().to_pylist()
    )
