"""Test that approximate queries stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from salesvane.plans.estimates import (
    estimate_order_value_percentiles,
    estimate_reach,
    reach_sketches,
)
from salesvane.queries import estimates
from salesvane.queries.shared_sql import ACCOUNTS_CTE
from salesvane.sources.tables import SalesTables
from tests.small_tables import make_df
from tests.support import assert_same_rows, rows, get_sample_dir, fetch_sql_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_sample_dir("sf0.1") if request.param == "sample" else awkward_folder


def test_reach_within_error_bounds(spark, folder):
    expected = fetch_sql_rows(
        folder,
        """
        WITH sold AS (
            SELECT *, year(order_date) AS y FROM order_lines JOIN products USING (product_id)
            JOIN sales_orders USING (order_id) JOIN customers USING (customer_id)
            JOIN territories USING (territory_id))
        SELECT territory_id, y, count(*), count(DISTINCT customer_id), count(DISTINCT product_id),
               (SELECT count(DISTINCT customer_id) FROM sold AS earlier
                WHERE earlier.territory_id = sold.territory_id AND earlier.y <= sold.y)
        FROM sold GROUP BY territory_id, y ORDER BY ALL""",
    )
    actual = sorted(rows(estimates.approx_territory_reach(spark, folder)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_duplicate_order_lines_do_not_change_reach_estimates(spark):
    tables = SalesTables.from_folder(spark, get_sample_dir("sf0.1"))
    lines_df = tables.order_lines
    subset_df = lines_df.filter("product_id % 7 = 0")

    def collect_reach(order_lines):
        sketches_df = reach_sketches(tables.replacing(order_lines=order_lines))
        return sorted(rows(estimate_reach(sketches_df).drop("line_count")))

    assert (
        collect_reach(lines_df)
        == collect_reach(lines_df.union(lines_df))
        == collect_reach(subset_df.union(lines_df))
    )


def test_order_value_percentiles_within_error_bounds(spark, folder):
    amounts_sql = """
        SELECT territory_id, year(order_date), list(total_due ORDER BY total_due)
        FROM sales_orders JOIN territories USING (territory_id) GROUP BY ALL ORDER BY ALL"""
    actual = sorted(rows(estimates.approx_order_value_percentiles(spark, folder)))
    for row, (*group_key, amounts) in zip(
        actual, fetch_sql_rows(folder, amounts_sql), strict=True
    ):
        n, quartiles = len(amounts), list(row[3:])
        assert row[:3] == (*group_key, n)
        assert amounts[0] <= quartiles[0] <= quartiles[1] <= quartiles[2] <= amounts[-1]
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_left(amounts, estimate) <= (p + 0.005) * n + 1
            assert bisect_right(amounts, estimate) >= (p - 0.005) * n - 1


def test_percentiles_handle_max_decimal_amount(spark, shop):
    max_amount = Decimal("999999999999999.9999")
    orders_df = make_df(spark, "sales_orders", [(1, 1, 1, "2024-01-01", max_amount)])
    result_df = estimate_order_value_percentiles(shop.replacing(sales_orders=orders_df))
    assert rows(result_df) == [(1, 2024, 1, max_amount, max_amount, max_amount)]


def test_customer_tertiles_within_error_bounds(spark, folder):
    actual = rows(estimates.approx_customer_tertiles(spark, folder))
    expected_sql = f"""
        WITH {ACCOUNTS_CTE} SELECT customer_id, territory, total_revenue, order_count FROM accounts"""
    assert_same_rows([row[:4] for row in actual], fetch_sql_rows(folder, expected_sql))
    for metric_idx, tertile_idx in ((2, 4), (3, 5)):
        values = sorted(row[metric_idx] for row in actual)
        value_tertiles = sorted({(row[metric_idx], row[tertile_idx]) for row in actual})
        assert len(value_tertiles) == len(set(values))
        assert [t for _, t in value_tertiles] == sorted(t for _, t in value_tertiles)
        for value, t in value_tertiles:
            assert bisect_left(values, value) / len(values) <= t / 3 + 0.01
            assert bisect_right(values, value) / len(values) >= (t - 1) / 3 - 0.01


def test_best_sellers_within_error_bounds(spark, folder):
    line_counts = dict(
        fetch_sql_rows(
            folder, "SELECT product_id, count(*) FROM order_lines GROUP BY ALL"
        )
    )
    total = sum(line_counts.values())
    actual = rows(estimates.approx_best_sellers(spark, folder))
    assert {row[0] for row in actual} >= {
        p for p, n in line_counts.items() if n >= total / 1000
    }
    for product_id, estimate, total_lines in actual:
        assert total_lines == total
        assert (
            line_counts[product_id]
            >= total / 2000
            >= abs(estimate - line_counts[product_id])
        )
