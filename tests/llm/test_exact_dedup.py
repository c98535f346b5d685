"""Tests for block-based exact deduplication, compared with grouping by the full text."""

from collections import defaultdict

from salesvane.llm import queries
from salesvane.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_documents_sql,
    collect_and_check_rows,
    documents,
    id_order,
    generate_text,
)
from tests.support import get_sample_dir


def assert_grouped_by_text(result_rows: list[dict], records: list[tuple]) -> None:
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[(text or "").encode().lower()].append(doc_id)
    assert len(result_rows) == len(records)
    for row in result_rows:
        group = groups[(row["text"] or "").encode().lower()]
        keep_id = max(group, key=id_order)
        assert (row["keep_id"], row["group_size"]) == (keep_id, len(group))
        assert row["kept"] == (row["doc_id"] == keep_id)


def test_groups_duplicates_with_small_blocks_skew_and_edge_cases(as_if_large):
    texts = ["abcd" * n + suffix for n in range(6) for suffix in ("", "a", "A", " ")]
    texts += ["abcdwxyz", "wxyzabcd", "ÄBCD", "äbcd", "Äbcd", *["The hot text"] * 150]
    records = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "THE HOT TEXT")]
    assert_grouped_by_text(
        collect_and_check_rows(
            find_exact_duplicates(documents(as_if_large, records), 4)
        ),
        records,
    )


def test_distinguishes_long_texts_differing_by_one_byte(spark):
    text = generate_text(1, 450_000)
    records = [
        *enumerate([text, text.upper(), f"{text[:-1]}!", f"{text[:99]}!{text[100:]}"])
    ]
    assert_grouped_by_text(
        collect_and_check_rows(find_exact_duplicates(documents(spark, records), 2**20)),
        records,
    )


def test_handles_empty_input(spark):
    assert collect_and_check_rows(find_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_documents_sql(
        queries.exact_copies(spark, data_dir), data_dir, queries.EXACT_COPIES_SQL
    )
