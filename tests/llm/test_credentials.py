"""Tests for credential scanning. All keys, passwords and hosts here are fake."""

import hashlib
import random
import re

import pytest

from salesvane.llm import queries
from salesvane.llm.credentials import find_credentials
from salesvane.llm.documents import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_and_check_rows, documents
from tests.support import get_physical_plan, rows, get_sample_dir

ACCESS = "AKIA" + "TEST" * 4
BARE_KEY = "Test/0" * 6 + "Test"
HEX = "0123456789abcdef"

# Each case is an input text and its expected (kind, value) matches.
CREDENTIAL_LINKING_CASES = [
    (f"id {ACCESS} key {BARE_KEY}", [("access", ACCESS), ("bare_key", BARE_KEY)]),
    (f"the checksum is {BARE_KEY}", []),
    (f"{ACCESS}\n \n{BARE_KEY}", [("access", ACCESS)]),
    (f"{ACCESS}{' ' * 200}{BARE_KEY}", [("access", ACCESS), ("bare_key", BARE_KEY)]),
    (f"{ACCESS}{' ' * 201}{BARE_KEY}", [("access", ACCESS)]),
    (
        "\U0001f600 user: demo\npassword: notreal",
        [("user", "demo"), ("short_secret", "notreal")],
    ),
    ("password: notreal", []),
    ("user=demo host=db.example.org https://example.org/", []),
    (
        "10.0.0.1:5432 pwd=notreal",
        [("address", "10.0.0.1:5432"), ("passphrase", "notreal")],
    ),
    (
        "order 1234567890123456 at https://shop.example.org",
        [("hex", "1234567890123456")],
    ),
    (
        "db://demo:notreal@db.example.org:5432/x",
        [
            ("url_user", "demo"),
            ("url_password", "notreal"),
            ("endpoint", "db.example.org:5432"),
        ],
    ),
]


def find_strong_spans(text: str | None, group: int = 1) -> list[tuple]:
    assign_regex = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assign_regex, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "é",
        "\U0001f600",
        "AKIA",
    ]
    fragments += [ACCESS, HEX, HEX[:8], "Token=", "passwd = '"]
    texts = [text for text, _ in CREDENTIAL_LINKING_CASES] + [
        "".join(rng.choices(fragments, k=30)) for _ in range(200)
    ]
    texts += ["x" * 1_000_000 + f" token={HEX}", f"{ACCESS} {HEX}\n" * 5_000]
    records = [*enumerate(texts), *EDGE_CASE_ROWS, (0, texts[0]), (None, texts[0])]
    result_rows = collect_and_check_rows(find_credentials(documents(spark, records)))
    assert len(result_rows) == len(records)
    return result_rows


def test_strong_patterns_are_always_reported_with_code_point_offsets(scanned):
    for row in scanned:
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        strong_spans = [
            span for span in spans if span[0] in ("assign", "access", "hex")
        ]
        assert strong_spans == find_strong_spans(row["text"])


@pytest.mark.parametrize(
    ("text", "expected"),
    CREDENTIAL_LINKING_CASES,
    ids=range(len(CREDENTIAL_LINKING_CASES)),
)
def test_weak_patterns_require_nearby_complementary_match(scanned, text, expected):
    for spans in (row["spans"] for row in scanned if row["text"] == text):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected
        assert all(span["linked"] == (len(spans) > 1) for span in spans)


def test_plan_has_no_text_shuffle_or_python_udf(spark):
    docs = read_table(spark, get_sample_dir("sf0.001"), "documents")
    plan = get_physical_plan(find_credentials(docs).select("doc_id", "spans"))
    shuffles = re.findall(r"Exchange.*", plan)
    assert (
        shuffles
        and not any("text" in shuffle for shuffle in shuffles)
        and "Python" not in plan
    )


def test_handles_empty_input(spark):
    assert collect_and_check_rows(find_credentials(documents(spark, []))) == []


def test_query_counts_and_hashes_strong_spans(spark):
    data_dir = get_sample_dir("sf0.01")
    texts = dict(rows(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    result_rows = queries.leaked_credentials(spark, data_dir).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        spans = find_strong_spans(texts[row.doc_id], group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_full_matches_are_reported_with_code_point_offsets(scanned):
    for row in scanned:
        spans = [
            (span["kind"], span["match_start"], span["end"]) for span in row["spans"]
        ]
        strong_spans = [
            span for span in spans if span[0] in ("assign", "access", "hex")
        ]
        assert sorted(strong_spans) == sorted(find_strong_spans(row["text"], group=0))


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f"\U0001f600 user=demo Token = '{HEX}' {ACCESS}"
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = queries.leaked_credentials(spark, str(tmp_path)).collect()
    strong_spans = "assign:12:37,hex:21:37,access:39:59"
    assert row.spans == f"user:7:11,{strong_spans}"
    assert row.base_sha256 == hashlib.sha256(strong_spans.encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
