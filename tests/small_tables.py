"""Small source tables for tests. All names and figures are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from salesvane.sources.schemas import MONEY_TYPE, SCHEMAS, TIMESTAMP_TYPE

# A dataset small enough to compute the expected result of every report by hand.
SAMPLE_TABLES = {
    "territories": [
        (1, "North", "US", 1200, 1000, 600, 500),
        (2, "South", "US", 900, 1000, 800, 700),
        (3, "East", "CA", 2400, 1600, 200, 400),  # ROI of 1,100%
        (4, "West", "CA", 500, 0, 0, 0),  # zero denominators
        (5, "Isle", "GB", 600, 500, 300, 250),  # no orders; growth ties with North
    ],
    "customers": [(1, None), (2, 7), (3, None), (4, None), (5, 8), (6, None)],
    "sales_orders": [
        (1, 1, 1, "2020-01-31", 110),
        (2, 1, 1, "2021-02-01", 220),
        (3, 1, 2, "2023-06-15", 330),  # the customer's second territory
        (4, 2, 1, "2020-03-10", 50),
        (5, 2, 1, "2021-12-31", 70),
        (6, 3, 3, "2022-12-31", 500),
        (7, 4, 4, "2022-11-30", 40),
        (8, 5, 3, "2023-05-05", 60),  # no order lines
    ],
    "order_lines": [
        (1, 100, 100),
        (1, 300, 10),
        (2, 100, 150),
        (2, 300, 20),
        (2, 400, 5),
        (3, 100, 300),  # the product has no sales in the prior year
        (4, 200, 0),  # zero baseline for growth
        (5, 200, 60),
        (6, 200, 90),
        (6, 101, 400),  # sold in one year only
        (7, 300, 10),
    ],
    "products": [
        (100, "Road", 10, 500, 300),
        (101, "Trail", 10, 400, 350),
        (200, "Frame", 20, 300, 150),
        (300, "Sock", 30, 110, 10),  # a margin of exactly 100
        (400, "Bolt", None, 5, 1),
    ],
    "subcategories": [(10, 1), (20, 2), (30, 3)],
    "categories": [(1, "Bikes"), (2, "Frames"), (3, "Socks")],
    "order_changes": [
        (
            11,
            6,
            "update",
            "2024-01-02",
            3,
            3,
            "2023-01-01",
            510,
        ),  # moves the order to another year
        (13, 7, "delete", "2024-01-03", None, None, None, None),
        (
            12,
            7,
            "update",
            "2024-01-09",
            4,
            4,
            "2022-11-30",
            45,
        ),  # late-arriving, precedes the delete
        (14, 9, "insert", "2024-01-04", 6, None, "2024-01-04", 15),
        (
            14,
            9,
            "insert",
            "2024-01-04",
            6,
            None,
            "2024-01-04",
            15,
        ),  # duplicate delivery
        (
            15,
            3,
            "update",
            "2024-01-05",
            2,
            1,
            "2023-06-15",
            330,
        ),  # moves the order to another account
        (16, 1, "touch", "2024-01-06", 1, 1, "2020-01-31", 999),
        (17, 2, "update", "2024-01-07", 1, 1, None, 999),
        (17, 2, "update", "2024-01-07", 1, 1, None, 999),
    ],
}


def awkward(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate random tables with many ties, zeros, credits, orphaned keys and boundary dates.

    Keys are skewed: one customer, one territory, one product and one order each account for
    about a third of the rows in the referencing table.
    """
    rng = random.Random(seed)

    def pick_skewed_key(hot_key: int, other_keys: list) -> int | None:
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def random_amount() -> str:
        edge_cases = [
            "0",
            "0.005",
            "-0.005",
            "-0.0049",
            "0.1",
            "0.3",
            "100",
            "-100",
            "1234567.895",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.5
            else f"{rng.uniform(0, 900):.4f}"
        )

    def random_timestamp() -> datetime:
        month_start = datetime(rng.randint(2020, 2025), rng.choice([1, 3, 10]), 1)
        offsets = [
            timedelta(0),
            timedelta(microseconds=-1),
            timedelta(hours=rng.uniform(0, 4000)),
        ]
        return month_start + rng.choice(offsets)

    def random_order() -> tuple:
        territory_id = pick_skewed_key(1, [None, *range(1, 10), 99])
        return (
            pick_skewed_key(5, range(1, 64)),
            territory_id,
            random_timestamp(),
            random_amount(),
        )

    def random_change(change_id: int) -> tuple:
        operation = rng.choice(
            ["insert", "update", "update", "delete", "Delete", "touch"]
        )
        fields = (None if rng.random() < 0.08 else field for field in random_order())
        return (
            change_id,
            pick_skewed_key(order_ids[9], order_ids[::7]),
            operation,
            random_timestamp(),
            *fields,
        )

    territory_names = [
        "Øst",
        "øst",
        "Øst",
        "Vale ",
        "Vale",
        "A, B",
        "",
        "Zed",
        "😀",
        "～",
        "Idle",
    ]
    order_ids = [2**33 + 3 * n for n in range(420)]
    changes = [random_change(change_id) for change_id in rng.sample(range(900), 120)]
    territory_amounts = ["0", "0.1", "0.3", "0.9", "-5", "150", "3000.5"]
    return {
        "territories": [
            (n, name, "XA", *rng.choices(territory_amounts, k=4))
            for n, name in enumerate(territory_names)
        ],
        "customers": [(n, rng.choice([None, None, 70, 71])) for n in range(3, 70)],
        "sales_orders": [(order_id, *random_order()) for order_id in order_ids[:400]],
        "order_lines": [
            (
                pick_skewed_key(order_ids[2], order_ids),
                pick_skewed_key(1, range(33)),
                random_amount(),
            )
            for _ in range(2400)
        ],
        "products": [
            (
                n,
                rng.choice(["Tent", "tent", " Tent", 'Two\n"lines"', "", "Écru"]),
                [None, 1, 2, 3, 4, 5, 6, 7, 99][n % 9],
                rng.choice([0, 101, 250, 400, "333.3333"]),
                rng.choice([0, 1, "0.0003", 150]),
            )
            for n in range(1, 31)
        ],
        "subcategories": [
            (1, 1),
            (2, 1),
            (3, 2),
            (4, 3),
            (5, 4),
            (6, 10),
            (7, 99),
            (8, 2),
        ],
        "categories": [
            (1, "Camp"),
            (2, "Camp"),
            (3, "camp"),
            (4, "Éclat"),
            (10, "Z"),
            (11, "B"),
        ],
        "order_changes": rng.sample(changes + changes[:25], 145),
    }


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Money and timestamps may be strings."""

    def cast_value(value, data_type):
        if value is not None and data_type == MONEY_TYPE:
            return Decimal(value)
        return (
            datetime.fromisoformat(value)
            if data_type == TIMESTAMP_TYPE and isinstance(value, str)
            else value
        )

    schema = SCHEMAS[name]
    records = [
        {f.name: cast_value(value, f.dataType) for f, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with a source table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_table_file(base_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(base_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(base_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory with one Parquet file and return the base directory."""
    for name, rows in tables.items():
        append_table_file(base_dir, name, rows)
    return str(base_dir)
