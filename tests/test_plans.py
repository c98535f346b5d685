"""Physical plan tests that guard against unnecessary scans and shuffles."""

import math
import re
from datetime import date

import pytest

from salesvane.jobs.bucketing import write_bucketed_tables
from salesvane.operators.joins import KEY_LOADS_PER_TASK, estimate_join_partitions
from salesvane.operators.ranking import add_quantile_buckets
from salesvane.plans import (
    allocation,
    cross_sell,
    products,
    reports,
    segments,
    territories,
)
from salesvane.plans.relations import (
    with_shared_sold_lines,
    sold_lines,
    sold_product_lines,
)
from salesvane.session import ROWS_PER_TASK_CONF_KEY
from salesvane.sources.tables import SalesTables
from tests.small_tables import SAMPLE_TABLES, make_df
from tests.support import assert_same_rows, get_physical_plan, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_scanned_columns(df) -> list[set[str]]:
    """Return the set of columns read by each table scan in the physical plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_fixed_partition_counts(df, key: str) -> set[int]:
    """Return the partition counts of the shuffles on ``key`` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(shuffle_pattern, get_physical_plan(df))))


def replicate_order_lines(tables: SalesTables, factor: int) -> SalesTables:
    replicated_df = tables.order_lines.selectExpr(
        "*", f"explode(sequence(1, {factor}))"
    )
    return tables.replacing(order_lines=replicated_df)


def test_unused_columns_are_pruned(shop):
    assert {"customer_id", "territory_id"} in get_scanned_columns(
        allocation.compute_unit_economics(shop)
    )


def test_salting_skewed_order_preserves_column_pruning(spark, settings, awkward_folder):
    with settings({**NO_BROADCAST_CONF, ROWS_PER_TASK_CONF_KEY: 100}):
        margins_df = cross_sell.get_high_margin_categories(
            SalesTables.from_folder(spark, awkward_folder)
        )
        assert re.search(
            r"hashpartitioning\(order_id#\w+, _lane", get_physical_plan(margins_df)
        )
    assert {"order_id", "product_id"} in get_scanned_columns(margins_df)
    assert {"order_id"} in get_scanned_columns(margins_df)


def test_date_filter_is_pushed_down(shop):
    plan = get_physical_plan(territories.reconcile_revenue_sources(shop, 2021))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)


def test_scorecard_scans_order_lines_once(shop):
    assert (
        get_scanned_columns(reports.territory_scorecard(shop)).count(
            {"order_id", "product_id"}
        )
        == 1
    )


def test_order_join_partitions_scale_with_line_count(spark, shop, settings):
    expected = rows(reports.territory_scorecard(shop, revenue_grain="order"))
    num_cores = spark.sparkContext.defaultParallelism
    with settings(
        {**NO_BROADCAST_CONF, ROWS_PER_TASK_CONF_KEY: shop.order_lines.count()}
    ):
        for num_partitions in (2 * num_cores, 4 * num_cores):
            tables = replicate_order_lines(shop, num_partitions * KEY_LOADS_PER_TASK)
            report = reports.territory_scorecard(tables, revenue_grain="order")
            assert (
                get_fixed_partition_counts(report, "order_id")
                == get_fixed_partition_counts(report, "product_id")
                == {num_partitions}
            )
        assert rows(report) == expected


def test_customer_join_partitions_scale_with_line_count(spark, shop, settings):
    expected = rows(territories.compute_territory_metrics(shop, "order"))
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    with settings(
        {**NO_BROADCAST_CONF, ROWS_PER_TASK_CONF_KEY: shop.order_lines.count()}
    ):
        tables = replicate_order_lines(shop, num_partitions * KEY_LOADS_PER_TASK)
        metrics_df = territories.compute_territory_metrics(tables, "order")
        sold_fraction = sold_product_lines(shop).count() / shop.order_lines.count()
        assert get_fixed_partition_counts(metrics_df, "customer_id") == {
            math.ceil(num_partitions * sold_fraction)
        }
        assert_same_rows(rows(metrics_df), expected)


def test_cross_sell_does_not_rescan_order_lines_after_aggregation(shop):
    assert not any(
        "order_id" in scan
        for scan in get_scanned_columns(reports.cross_sell_priority(shop))
    )


def test_reports_reuse_shared_join_without_rescanning_order_lines(shop):
    shared_tables = with_shared_sold_lines(shop)
    shared_tables.order_lines = shop.order_lines.limit(0)
    for name in ("product_growth_matrix", "cross_sell_priority", "territory_scorecard"):
        build_report = getattr(reports, name)
        assert rows(build_report(shared_tables)) == rows(build_report(shop))


def test_shared_lines_are_counted_once_and_not_rejoined(shop, settings, monkeypatch):
    def count_spy(df):
        counted_columns.append(df.columns)
        return original_count(df)

    df_class = type(shop.order_lines)
    counted_columns = []
    original_count = df_class.count
    monkeypatch.setattr(df_class, "count", count_spy)
    with settings(NO_BROADCAST_CONF):
        assert "Join" not in get_physical_plan(
            sold_product_lines(with_shared_sold_lines(shop))
        )
    assert counted_columns == [shop.order_lines.columns]


@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_shared_join_handles_null_unmatched_and_duplicate_keys(
    spark, shop, settings, joins
):
    edge_case_rows = {
        "products": [
            SAMPLE_TABLES["products"][0],
            (200, "Frame", 30, None, 1),
            (None, "Gift", 10, 1, 1),
        ],
        "order_lines": [
            (1, None, 1),
            (None, 100, 2),
            (1, 999, 3),
            (99, 100, 4),
            (1, 100, None),
        ],
        "sales_orders": [SAMPLE_TABLES["sales_orders"][0], (2, None, None, None, None)],
    }
    tables = shop.replacing(
        **{
            name: make_df(spark, name, SAMPLE_TABLES[name] + extra_rows)
            for name, extra_rows in edge_case_rows.items()
        }
    )
    with settings(joins):
        shared_tables = with_shared_sold_lines(tables)
        for get_lines in (sold_lines, sold_product_lines):
            expected_df = get_lines(tables).drop("product_name")
            assert_same_rows(
                rows(get_lines(shared_tables), *expected_df.columns), rows(expected_df)
            )
        tables_without_lines = tables.replacing(order_lines=shop.order_lines.limit(0))
        assert sold_product_lines(
            with_shared_sold_lines(tables_without_lines)
        ).isEmpty()


def test_win_back_list_applies_group_limit_before_shuffle(shop):
    win_back_df = segments.build_win_back_list(
        segments.assign_account_segments(shop, date(2024, 1, 1))
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(win_back_df))


def test_quantile_buckets_do_not_shuffle_large_table(spark, settings):
    with settings({ROWS_PER_TASK_CONF_KEY: 100}):
        plan = get_physical_plan(
            add_quantile_buckets(spark.range(1_000), {"third": "id"}, 3, [])
        )
    main_plan_lines = [
        line for line in plan.splitlines() if not line.lstrip().startswith(":")
    ]
    assert not any(
        operator in line
        for line in main_plan_lines
        for operator in ("Exchange", "Window")
    )


def test_bucketed_order_join_avoids_shuffle(spark, shop, settings):
    spark.sql("CREATE DATABASE bucketed")
    write_bucketed_tables(shop, "bucketed", buckets=4)
    bucketed_tables = write_bucketed_tables(shop, "bucketed", buckets=4)
    with settings(NO_BROADCAST_CONF):
        unbucketed_df, bucketed_df = (
            products.compute_product_annual_revenue(tables)
            for tables in (shop, bucketed_tables)
        )
        assert "hashpartitioning(order_id" in get_physical_plan(unbucketed_df)
        assert "hashpartitioning(order_id" not in get_physical_plan(bucketed_df)
        assert_same_rows(rows(bucketed_df), rows(unbucketed_df))


def test_large_bucketed_fact_table_is_not_repartitioned(spark, settings):
    fact_df = spark.range(10_000, numPartitions=1)
    fact_df.write.bucketBy(2, "id").saveAsTable("bucketed_facts")
    with settings({**NO_BROADCAST_CONF, ROWS_PER_TASK_CONF_KEY: 1}):
        assert (
            estimate_join_partitions(fact_df, fact_df, "id")
            == 10_000 // KEY_LOADS_PER_TASK
        )
        assert (
            estimate_join_partitions(spark.table("bucketed_facts"), fact_df, "id")
            is None
        )
