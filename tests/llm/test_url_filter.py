"""Tests for the point-in-time URL filter, checked by replaying the rule history per capture."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from salesvane.llm.url_filter import filter_captures
from tests.support import rows


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def table(spark, records: list[tuple], *names: str):
    """Build a DataFrame of string columns followed by a timestamp given as a day offset.

    Extra columns are added to check for collisions with the filter's internal column names.
    """
    *string_columns, day_offsets = zip(*records) if records else [()] * len(names)
    columns = [pa.array(column, pa.string()) for column in string_columns]
    columns.append(
        pa.array([n if n is None else str(day(n)) for n in day_offsets], pa.string())
    )
    extra_columns = (
        f"1 AS {name}" for name in ("_capture", "_rule", "labels", "period", "rank")
    )
    return spark.createDataFrame(pa.table(columns, names)).selectExpr(
        *names[:-1],
        f"cast({names[-1]} AS timestamp_ntz) AS {names[-1]}",
        *extra_columns,
    )


def run_url_filter(
    spark, captures: list[tuple], rules: list[tuple]
) -> dict[tuple, tuple]:
    result = filter_captures(
        table(spark, captures, "url", "fetched_at"),
        table(spark, rules, "pattern", "action", "effective_at"),
    )
    actual = rows(
        result, "url", "fetched_at", "verdict", "rule", "kept", "_capture", "_rule"
    )
    assert len(actual) == len(captures) and all(row[5:] == (1, 1) for row in actual)
    assert all(row[4] == (row[2] in ("allowed", "unlisted")) for row in actual)
    return {row[:2]: row[2:4] for row in actual}


def test_returns_expected_verdicts(spark):
    rules = [
        ("Spam.example", "block", 10),
        ("spam.example", "remove", 100),
        ("https://spam.example/docs/", "allow", 20),
        ("tie.example", "allow", 5),
        ("tie.example", "block", 5),
        ("tie.example", "block", 5),
        *[(None, "block", 0), ("", "block", 0), ("ok.example", "shrug", 0)],
        *[("ok.example", None, 0), ("ok.example", "block", None)],
    ]
    cases = [
        ("http://spam.example/", 9.999, "unlisted"),
        ("http://spam.example/", 10, "blocked"),
        ("http://spam.example/", 10, "blocked"),
        ("http://spam.example/", 100, "unlisted"),
        ("HTTPS://ok.example@WWW.Spam.Example.:8080?q=/docs", 99, "blocked"),
        ("http://spam.example/docs/a#top", 50, "allowed"),
        ("http://spam.example/docs/a#top", 15, "blocked"),
        ("http://spam.example/docsify", 50, "blocked"),
        ("http://" + "a." * 5_000 + "spam.example" + "/x" * 50_000, 50, "blocked"),
        ("http://notspam.example/spam.example", 50, "unlisted"),
        ("ok.example", 50, "unlisted"),
        ("tie.example", 5_000, "blocked"),
        ("http://spam.example/", None, "undated"),
        *[(url, 50, "invalid") for url in (None, "", "http://", "not a url")],
    ]
    actual = run_url_filter(spark, [case[:2] for case in cases], rules)
    assert [actual[url, day(fetch_day)][0] for url, fetch_day, _ in cases] == [
        case[2] for case in cases
    ]


def test_matches_replay_with_long_history_and_skewed_host(as_if_large):
    rng = random.Random(1)
    patterns = [
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "w.a.example",
        "w.a.example/x",
    ]
    actions = ["remove", "allow", "block"]
    rules = [
        (rng.choice(patterns), rng.choice(actions), rng.randrange(90))
        for _ in range(99)
    ]
    captures = [(rng.choice(patterns), rng.randrange(-5, 120)) for _ in range(300)]
    actual = run_url_filter(as_if_large, captures + [captures[0]] * 150, rules)
    for url, fetch_day in captures:
        sorted_rules = sorted(rules, key=lambda rule: (rule[2], actions.index(rule[1])))
        state = {
            pattern: action
            for pattern, action, effective_day in sorted_rules
            if effective_day <= fetch_day
        }
        active_patterns = [
            p for p in patterns if p in url and state.get(p, "remove") != "remove"
        ]
        expected = (
            (f"{state[active_patterns[-1]]}ed", active_patterns[-1])
            if active_patterns
            else ("unlisted", None)
        )
        assert actual[url, day(fetch_day)] == expected


@pytest.mark.parametrize("captures", [[], [("a.example", 1)]])
def test_empty_input(spark, captures):
    assert list(run_url_filter(spark, captures, []).values()) == [
        ("unlisted", None)
    ] * len(captures)
