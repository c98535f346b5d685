"""Arrival order, batch boundaries and restarts do not change what the streaming jobs hold."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesvane.queries import streams
from salesvane.queries.period import AS_OF
from salesvane.streaming.first_purchases import FirstPurchaseStream
from salesvane.streaming.order_state import OrderStateStream
from salesvane.streaming.spells import SpellStream
from salesvane.streaming.totals import (
    AccountMetricsStream,
    DailyRevenueStream,
    ProductRevenueStream,
)
from tests.small_tables import (
    SAMPLE_TABLES,
    append_table_file,
    make_arrow_table,
    awkward,
    write_tables,
)
from tests.support import assert_matches_sql, rows, count_scanned_rows

JOBS = {
    ProductRevenueStream: (["order_lines"], streams.STREAM_PRODUCT_ANNUAL_REVENUE_SQL),
    AccountMetricsStream: (["sales_orders"], streams.STREAM_CUSTOMER_METRICS_SQL),
    DailyRevenueStream: (["sales_orders"], streams.STREAM_DAILY_TERRITORY_REVENUE_SQL),
    OrderStateStream: (["order_changes"], streams.STREAM_ORDER_STATE_SQL),
    SpellStream: (["sales_orders"], streams.STREAM_CUSTOMER_LAPSES_SQL),
    FirstPurchaseStream: (
        ["sales_orders", "order_lines"],
        streams.STREAM_FIRST_CATEGORY_PURCHASE_SQL,
    ),
}


def write_static_tables(folder, tables: dict, streamed: list[str]) -> str:
    """Write all but the streamed tables, which start as empty folders."""
    for name in streamed:
        (folder / f"{name}.parquet").mkdir(parents=True)
    return write_tables(
        folder, {n: table for n, table in tables.items() if n not in streamed}
    )


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_shuffled_files_and_a_crash_give_the_batch_result(spark, tmp_path, kind):
    streamed, sql = JOBS[kind]
    tables = awkward(seed=1)
    output = f"{tmp_path}/out"
    source = write_static_tables(tmp_path / "in", tables, streamed)
    for name in streamed:
        random.Random(7).shuffle(tables[name])

    def deliver(third: int) -> None:
        for name in streamed:
            append_table_file(source, name, tables[name][third::3])

    class Crashing(kind):
        """Stops once its second batch is written, before the checkpoint can record that."""

        def write(self, batch, version):
            super().write(batch, version)
            if version == 1:
                raise RuntimeError("stopped")

    deliver(0)
    deliver(1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        Crashing(spark, source, output, files_per_batch=1).catch_up()
    deliver(2)
    job = kind(spark, source, output).catch_up()

    assert job.table.version() == 2
    assert_matches_sql(
        job.result(AS_OF) if kind is SpellStream else job.result(), source, sql
    )


def test_a_late_order_unites_two_spells(spark, tmp_path):
    source = write_static_tables(tmp_path / "in", SAMPLE_TABLES, ["sales_orders"])
    job = SpellStream(spark, source, f"{tmp_path}/out")

    def spells_after(*orders):
        append_table_file(source, "sales_orders", orders)
        spells = job.catch_up().result(date(2023, 1, 1))
        return sorted(rows(spells, "first_order_date", "order_count", "status"))

    assert spells_after((1, 1, 1, "2020-01-31", 5), (2, 1, None, "2021-02-01", 5)) == [
        (datetime(2020, 1, 31), 1, "won_back"),
        (datetime(2021, 2, 1), 1, "lapsed"),
    ]
    assert spells_after((3, 1, 2, "2020-08-01", 5), (4, 1, 2, "2022-01-01", 5)) == [
        (datetime(2020, 1, 31), 4, "active")
    ]


def test_a_line_waits_for_its_order_and_no_longer(spark, tmp_path):
    source = write_static_tables(
        tmp_path / "in", SAMPLE_TABLES, ["sales_orders", "order_lines"]
    )
    job = FirstPurchaseStream(spark, source, f"{tmp_path}/out")
    append_table_file(source, "order_lines", [(1, 100, 5), (2, 101, 5)])
    append_table_file(source, "sales_orders", [(1, 3, 1, "2022-05-01", 5)])
    assert rows(job.catch_up().result(), "first_order_id") == [(1,)]
    assert rows(job.waiting.read()) == [(2, 1)]

    append_table_file(source, "sales_orders", [(2, 3, 2, "2021-01-01", 5)])
    assert rows(job.catch_up().result()) == [(3, 1, 2, datetime(2021, 1, 1), 2)]
    assert job.waiting.read().isEmpty()


def test_first_purchases_read_a_batch_once_and_count_no_cache(
    spark, tmp_path, monkeypatch
):
    def watched(df):
        if df.is_cached:
            counted.append(df.columns)
        return count(df)

    frame_type, counted = type(spark.range(0)), []
    count = frame_type.count
    monkeypatch.setattr(frame_type, "count", watched)
    source = write_tables(tmp_path / "in", SAMPLE_TABLES)
    job = FirstPurchaseStream(spark, source, f"{tmp_path}/out")
    query = job.start()
    query.awaitTermination()

    rows_read = sum(batch["numInputRows"] for batch in query.recentProgress)
    assert rows_read == len(SAMPLE_TABLES["sales_orders"]) + len(
        SAMPLE_TABLES["order_lines"]
    )
    assert counted == []
    assert_matches_sql(job.result(), source, streams.STREAM_FIRST_CATEGORY_PURCHASE_SQL)


def test_first_purchases_with_nulls_repeats_and_an_empty_batch(spark, tmp_path):
    source = write_static_tables(
        tmp_path / "in", SAMPLE_TABLES, ["sales_orders", "order_lines"]
    )
    job = FirstPurchaseStream(spark, source, f"{tmp_path}/out")
    append_table_file(source, "order_lines", [])
    assert job.catch_up().result().isEmpty()

    orders = [(1, 3, None, "2020-01-01", 5), (2, None, 1, "2020-01-01", 5)]
    lines = [(1, 100, 5), (2, 100, 5), (3, 100, None), (3, None, 5), (None, 200, 5)]
    append_table_file(
        source, "sales_orders", [*orders, (3, 3, 2, "2021-01-01", None)] * 2
    )
    append_table_file(source, "order_lines", lines * 2)
    assert rows(job.catch_up().result()) == [(3, 1, 3, datetime(2021, 1, 1), 2)]
    assert rows(job.waiting.read()) == [(None, 2)]


def test_invalid_changes_are_quarantined_once(spark, tmp_path):
    source = write_static_tables(tmp_path / "in", {}, ["order_changes"])
    for _ in range(2):
        append_table_file(source, "order_changes", SAMPLE_TABLES["order_changes"])
    job = OrderStateStream(
        spark, source, f"{tmp_path}/out", files_per_batch=1
    ).catch_up()
    assert sorted(rows(job.quarantine.read(), "change_id")) == [(16,), (17,)]
    assert job.quarantine.version() == 1 and job.quarantine.changes(after=0).isEmpty()
    assert sorted(rows(job.result(), "order_id", "deleted", "change_count")) == [
        (3, False, 1),
        (6, False, 1),
        (7, True, 2),
        (9, False, 1),
    ]


def test_a_broken_file_stops_a_running_stream(spark, tmp_path):
    source = write_tables(tmp_path / "in", SAMPLE_TABLES)
    job = DailyRevenueStream(spark, source, f"{tmp_path}/out")
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
        broken = make_arrow_table(
            "sales_orders", SAMPLE_TABLES["sales_orders"]
        ).drop_columns("territory_id")
        pq.write_table(broken, tmp_path / "late.parquet")
        (tmp_path / "late.parquet").rename(
            f"{source}/sales_orders.parquet/part-9.parquet"
        )
        with pytest.raises(
            StreamingQueryException, match="SchemaError.*territory_id is missing"
        ):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert job.table.version() == 0


def test_a_batch_reads_only_the_orders_near_its_own(spark, tmp_path, settings):
    source = write_static_tables(tmp_path / "in", SAMPLE_TABLES, ["sales_orders"])
    for first in range(0, 8, 2):
        append_table_file(
            source, "sales_orders", SAMPLE_TABLES["sales_orders"][first : first + 2]
        )
    job = ProductRevenueStream(spark, source, f"{tmp_path}/out")
    with settings({"spark.sql.adaptive.enabled": "false"}):
        touched = job.tables_touched_by(
            spark.sql("SELECT 5L AS order_id"), sales_orders="order_id"
        )
        assert count_scanned_rows(touched.sales_orders) == 2
