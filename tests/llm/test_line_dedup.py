"""Tests for deduplicating repeated runs of lines, compared with a brute-force search."""

import random

import pytest

from salesvane.llm import queries
from salesvane.llm.line_dedup import MinRunLength, remove_repeated_runs, winnow
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_documents_sql,
    collect_and_check_rows,
    documents,
    id_order,
    generate_text,
)
from tests.support import get_sample_dir

PASSAGE = generate_text(1, 51)


def find_duplicates_brute_force(
    records: list[tuple], min_length: MinRunLength
) -> dict[tuple, list[int]]:
    seen_runs, removed_by_doc = set(), {}
    for doc_id, text in sorted(set(records), key=lambda row: id_order(row[0])):
        lines = [
            (n, line.strip())
            for n, line in enumerate((text or "").encode().split(b"\n"))
        ]
        lines, removed_lines = [line for line in lines if line[1]], set()
        for first in range(len(lines)):
            for last in range(first, min(len(lines), first + 12)):
                run = tuple(line for _, line in lines[first : last + 1])
                if (
                    len(run) >= min_length.lines
                    or len(b" ".join(run).split()) >= min_length.words
                ):
                    if run in seen_runs:
                        removed_lines.update(range(lines[first][0], lines[last][0] + 1))
                    seen_runs.add(run)
        removed_by_doc[doc_id, text] = sorted(removed_lines)
    return removed_by_doc


@pytest.mark.parametrize("length", [MinRunLength(), MinRunLength(lines=4, words=6)])
def test_removes_only_later_occurrences_of_repeated_runs(as_if_large, length):
    rng = random.Random(2)
    lines = [
        "",
        " ",
        "menu",
        "menu\r",
        PASSAGE,
        *(generate_text(n, n % 4 + 1) for n in range(10, 17)),
    ]
    records = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 11)))) for n in range(80)
    ]
    records += EDGE_CASE_ROWS + [
        records[5],
        (None, f"top\n{PASSAGE}"),
        (500, "again\n" * 20_000),
    ]
    expected = find_duplicates_brute_force(records, length)
    docs = documents(as_if_large, records, original=[text for _, text in records])
    result_rows = collect_and_check_rows(remove_repeated_runs(docs, length))
    assert len(result_rows) == len(records)
    for row in result_rows:
        original, removed_lines = row["original"], set(row["removed_lines"])
        assert row["removed_lines"] == expected[row["doc_id"], original]
        remaining_lines = (
            line
            for n, line in enumerate((original or "").split("\n"))
            if n not in removed_lines
        )
        assert row["text"] == (original and "\n".join(remaining_lines))


def test_detects_run_whose_lines_first_occur_non_contiguously(spark):
    records = [(1, "a\nx\nb\ny\nc"), (2, "a\nb\nc")]
    records += [(3, f"new\na\n\nb\nc\n\n{PASSAGE}"), (4, PASSAGE)]
    result_rows = collect_and_check_rows(
        remove_repeated_runs(documents(spark, records))
    )
    texts = {row["doc_id"]: row["text"] for row in result_rows}
    assert texts == {**dict(records[:2]), 3: f"new\n\n{PASSAGE}", 4: ""}


def test_winnowing_selects_about_half_of_short_lines(spark):
    text = "\n".join(f"line {number}" for number in range(2_000))
    assert 900 < winnow(documents(spark, [(1, text)]), MinRunLength()).count() < 1_100


def test_handles_empty_input(spark):
    assert collect_and_check_rows(remove_repeated_runs(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    result = queries.texts_without_repeats(spark, data_dir)
    assert_matches_documents_sql(result, data_dir, queries.TEXTS_WITHOUT_REPEATS_SQL)
