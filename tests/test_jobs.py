"""Test batch job outputs, failure recovery and idempotency."""

import json
from datetime import date
from pathlib import Path

import pytest

from salesvane import cli
from salesvane.jobs import sales_fact, validation
from salesvane.jobs.account_figures import refresh_account_figures
from salesvane.jobs.order_ledger import OrderLedger
from salesvane.jobs.product_revenue import restate_product_revenue, get_restatements
from salesvane.jobs.report_pack import write_report_pack
from salesvane.jobs.segment_history import update_segment_history
from salesvane.plans import reports
from salesvane.queries import jobs, products
from salesvane.queries.period import AS_OF, YEAR_ENDS
from salesvane.sources.tables import SalesTables
from tests.small_tables import SAMPLE_TABLES, awkward, make_df
from tests.support import assert_matches_sql, assert_same_rows, rows, fetch_sql_rows


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_report_pack_resumes_without_rewriting_completed_reports(
    spark, awkward_folder, tmp_path, monkeypatch
):
    def build_failing_report(tables):
        return tables.products.selectExpr("cast(raise_error('stopped') AS string) AS x")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(reports, "product_growth_matrix", build_failing_report)
        write_report_pack(spark, awkward_folder, str(tmp_path), AS_OF)
    assert len(list(tmp_path.iterdir())) == 5
    mtimes_before = get_file_mtimes(tmp_path)

    cli.main(
        [
            "reports",
            f"--input={awkward_folder}",
            f"--output={tmp_path}",
            f"--as-of={AS_OF}",
        ]
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    output_sql = f"SELECT * FROM '{tmp_path}/product_growth_matrix/*.parquet'"
    expected = fetch_sql_rows(awkward_folder, products.PRODUCT_GROWTH_MATRIX_SQL)
    assert fetch_sql_rows(awkward_folder, output_sql) == expected

    with pytest.raises(FileExistsError, match="budget=10000000"):
        write_report_pack(spark, awkward_folder, str(tmp_path), AS_OF, budget=5)


def test_validation_writes_invalid_rows(spark, shop, tmp_path):
    customers_df = make_df(
        spark, "customers", [*SAMPLE_TABLES["customers"][1:], (2, 8), (2, 9), (None, 1)]
    )
    summary_df = validation.validate_sources(
        shop.replacing(customers=customers_df), str(tmp_path)
    )
    assert summary_df.count() == 21
    assert sorted(rows(summary_df.filter("violations > 0"))) == [
        ("customers", "customer_id", "duplicate_key", 8, 3),
        ("products", "subcategory_id", "null_reference", 5, 1),
        ("sales_orders", "customer_id", "unknown_reference", 8, 3),
        ("sales_orders", "order_id", "no_lines", 8, 1),
        ("territories", "cost_ytd", "zero_divisor", 5, 1),
        ("territories", "sales_last_year", "zero_divisor", 5, 1),
    ]
    ((order_without_lines,),) = rows(
        validation.read_violations(spark, str(tmp_path)).filter("rule = 'no_lines'"),
        "row",
    )
    assert json.loads(order_without_lines)["order_id"] == 8


def test_sales_fact_rebuild_overwrites_accepted_and_quarantined_rows(
    spark, shop, tmp_path
):
    output_path = str(tmp_path)
    sales_fact.build_sales_fact(shop, output_path)
    quarantined_df = sales_fact.read_sales_fact(
        spark, output_path, sales_fact.QUARANTINED
    )
    assert rows(quarantined_df, "product_id", "missing") == [(400, "subcategory")]
    year_partitions = sorted(path.name for path in tmp_path.glob("outcome=accepted/*"))
    assert year_partitions == [f"order_year={year}" for year in range(2020, 2024)]

    valid_lines_df = shop.order_lines.filter("product_id <> 400")
    sales_fact.build_sales_fact(shop.replacing(order_lines=valid_lines_df), output_path)
    assert sales_fact.read_sales_fact(spark, output_path).count() == 10
    assert sales_fact.read_sales_fact(
        spark, output_path, sales_fact.QUARANTINED
    ).isEmpty()
    assert spark.read.parquet(output_path).count() == valid_lines_df.count()


def test_sales_fact_refuses_to_overwrite_unrelated_files(shop, tmp_path):
    (tmp_path / "theirs.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="did not write"):
        sales_fact.build_sales_fact(shop, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs.txt"]


def test_out_of_order_change_does_not_restore_deleted_order(spark, shop, tmp_path):
    ledger = OrderLedger(spark, str(tmp_path))
    ledger.load(shop.sales_orders)
    change_feed = SAMPLE_TABLES["order_changes"]
    for batch in (change_feed[:2], change_feed[2:], change_feed):
        ledger.apply(make_df(spark, "order_changes", batch))
    ledger.load(shop.sales_orders)

    assert sorted(rows(ledger.orders(), "order_id", "total_due", "last_change_id")) == [
        (1, 110, None),
        (2, 220, None),
        (3, 330, 15),
        (4, 50, None),
        (5, 70, None),
        (6, 510, 11),
        (8, 60, None),
        (9, 15, 14),
    ]
    assert ledger.table.changes(after=2).isEmpty()
    assert sorted(rows(ledger.quarantine.read(), "change_id", "fault")) == [
        (16, "unknown change_type"),
        (17, "missing order_date"),
    ]


def test_incremental_refresh_rewrites_only_affected_rows(spark, shop, tmp_path):
    ledger = OrderLedger(spark, f"{tmp_path}/ledger")
    ledger.load(shop.sales_orders)
    refresh_account_figures(shop, ledger, f"{tmp_path}/accounts")
    restate_product_revenue(shop, ledger, f"{tmp_path}/revenue")
    ledger.apply(shop.order_changes)
    accounts_table = refresh_account_figures(shop, ledger, f"{tmp_path}/accounts")
    revenue_table = restate_product_revenue(shop, ledger, f"{tmp_path}/revenue")

    assert sorted(
        rows(accounts_table.changes(after=0), "customer_id", "territory")
    ) == [
        (1, "South US"),
        (2, "North US"),
        (3, "East CA"),
        (4, "West CA"),
    ]
    assert sorted(rows(get_restatements(revenue_table, since=0))) == [
        (101, 2022, 400, None, -400),
        (101, 2023, None, 400, 400),
        (200, 2022, 90, None, -90),
        (200, 2023, None, 90, 90),
        (300, 2022, 10, None, -10),
    ]


def test_results_are_independent_of_change_feed_batching_and_replay(
    spark, awkward_folder, tmp_path
):
    tables = SalesTables.from_folder(spark, awkward_folder)
    change_feed = awkward()["order_changes"]
    ledger = OrderLedger(spark, f"{tmp_path}/ledger")
    ledger.load(tables.sales_orders)
    # Applying two batches in one step simulates a run that stopped before refreshing the downstream tables.
    for batches in (
        [],
        [change_feed[90:]],
        [change_feed[:40], change_feed[30:90]],
        [change_feed],
    ):
        for batch in batches:
            ledger.apply(make_df(spark, "order_changes", batch))
        accounts_table = refresh_account_figures(tables, ledger, f"{tmp_path}/accounts")
        revenue_table = restate_product_revenue(tables, ledger, f"{tmp_path}/revenue")

    assert_matches_sql(ledger.orders(), awkward_folder, jobs.ORDER_CHANGES_MERGE_SQL)
    assert_matches_sql(
        accounts_table.read(), awkward_folder, jobs.CUSTOMER_METRICS_REFRESH_SQL
    )
    restatements_df = get_restatements(revenue_table, since=0)
    assert_matches_sql(
        restatements_df, awkward_folder, jobs.PRODUCT_REVENUE_RESTATEMENT_SQL
    )
    assert (
        accounts_table.changes(after=3).isEmpty()
        and revenue_table.changes(after=3).isEmpty()
    )


def test_incremental_segment_history_matches_backfill(spark, awkward_folder, tmp_path):
    tables = SalesTables.from_folder(spark, awkward_folder)
    for cutoff_dates in (YEAR_ENDS[:1], YEAR_ENDS[:2], YEAR_ENDS[2:], [AS_OF]):
        history_table = update_segment_history(tables, str(tmp_path), cutoff_dates)
    mtimes_before = get_file_mtimes(tmp_path)
    update_segment_history(tables, str(tmp_path), [AS_OF])
    update_segment_history(tables, str(tmp_path), YEAR_ENDS)
    with pytest.raises(ValueError, match="already past 2022-06-30"):
        update_segment_history(tables, str(tmp_path), [date(2022, 6, 30)])

    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = fetch_sql_rows(awkward_folder, jobs.CUSTOMER_SEGMENT_HISTORY_SQL)
    assert_same_rows(rows(history_table.read()), expected)
