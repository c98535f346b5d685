"""Small test corpora and assertion helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, rows

# Extra columns whose names collide with the operators' internal ones. They must pass through unchanged.
COLLIDING_COLUMNS = [
    "key",
    "hash",
    "row",
    "count",
    "node",
    "name",
    "word",
    "ids",
    "lines",
    "label",
    "weight",
    "_key",
    "_result",
    "_RESULT_",
    "_lane",
    "_source",
    "_plan",
    "_language",
    "dotted.name",
]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, None),
    (9003, ""),
    (9004, " \t\r\n\v\f "),
    (None, "a text without an id"),
    (None, None),
    (9005, "one row that is stored twice"),
    (9005, "one row that is stored twice"),
    (9006, "two texts"),
    (9006, "under one id"),
    (-(2**63), "Ünï cödé İ 漢字 \U0001f600 \x00 end"),
    (2**63 - 1, "x"),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate random text that shares no long word sequence with text from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, records: list[tuple], **extra_columns: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` records, adding metadata and colliding columns."""
    ids, texts = zip(*records) if records else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(ids), pa.string()),
        "source": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        **{
            name: pa.array([name] * len(ids), pa.string()) for name in COLLIDING_COLUMNS
        },
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns))


def collect_and_check_rows(result: DataFrame) -> list[dict]:
    """Collect an operator's output rows and assert that the colliding columns are unchanged."""
    result_rows = result.toArrow().to_pylist()
    assert all(row[name] == name for row in result_rows for name in COLLIDING_COLUMNS)
    return result_rows


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs first."""
    return doc_id is not None, doc_id or 0


def assert_matches_documents_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches a DuckDB query on the ``documents`` table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(rows(result), expected.fetchall())
