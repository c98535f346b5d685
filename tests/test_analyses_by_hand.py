"""Tests for the advanced analyses on the sample tables, checked against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from salesvane.plans import (
    affinity,
    allocation,
    products,
    retention,
    segments,
    territories,
)
from tests.small_tables import SAMPLE_TABLES, make_df
from tests.support import assert_same_rows, rows

YEAR_END = date(2022, 12, 31)
AS_OF = date(2023, 12, 1)


@pytest.fixture
def shop_with(spark, shop):
    """Return a factory that overrides the rows of selected sample tables."""
    return lambda **tables: shop.replacing(
        **{name: make_df(spark, name, records) for name, records in tables.items()}
    )


@pytest.fixture
def more_orders(shop_with):
    return lambda *orders: shop_with(
        sales_orders=[*SAMPLE_TABLES["sales_orders"], *orders]
    )


def test_cohort_lifetime_value(more_orders):
    result = retention.compute_cohort_lifetime_value(
        more_orders((9, 6, 1, "2020-01-05", 30))
    )
    assert sorted(rows(result)) == [
        (date(2020, 1, 1), 0, 2, 2, 1.0, 140, 70.0),
        (date(2020, 1, 1), 13, 2, 1, 0.5, 220, 180.0),
        (date(2020, 1, 1), 41, 2, 1, 0.5, 330, 345.0),
        (date(2020, 3, 1), 0, 1, 1, 1.0, 50, 50.0),
        (date(2020, 3, 1), 21, 1, 1, 1.0, 70, 120.0),
        (date(2022, 11, 1), 0, 1, 1, 1.0, 40, 40.0),
        (date(2022, 12, 1), 0, 1, 1, 1.0, 500, 500.0),
        (date(2023, 5, 1), 0, 1, 1, 1.0, 60, 60.0),
    ]


def test_repurchase_intervals(more_orders):
    result = retention.compute_repurchase_intervals(
        more_orders((9, 1, 1, "2021-02-01", 5))
    )
    assert sorted(rows(result)) == [
        ("Business Account", 2021, 1, 661.0, 661.0, 661.0, 1),
        ("Individual Consumer", 2021, 2, 183.5, 183.5, 275.25, 1),
        ("Individual Consumer", 2023, 1, 864.0, 864.0, 864.0, 1),
    ]


def test_territory_saturation(more_orders):
    tables = more_orders(
        (9, 1, 1, "2023-01-10", 30),
        (10, 6, 1, "2022-05-01", 10),
        (11, 3, 1, "2023-02-01", 90),
    )
    assert sorted(
        rows(
            territories.compute_territory_saturation(tables).filter("territory_id = 1")
        )
    ) == [
        (1, 2020, 2, 2, 0, 0, 0, 160, 1.0),
        (1, 2021, 2, 0, 2, 0, 0, 290, 0.0),
        (1, 2022, 1, 1, 0, 0, 2, 10, 1.0),
        (1, 2023, 2, 1, 0, 1, 1, 120, 0.75),
    ]


def test_revenue_concentration(shop):
    expected = [
        (1, 2, 450, 330 / 450, 2, 210 / 900),
        (2, 1, 330, 1.0, 1, 0.0),
        (3, 2, 560, 500 / 560, 1, 440 / 1120),
        (4, 1, 40, 1.0, 1, 0.0),
    ]
    assert_same_rows(rows(territories.compute_revenue_concentration(shop)), expected)


def test_revenue_bridge_distinguishes_new_and_returning_customers(shop_with):
    last_year = [(1, "03", 100), (2, "09", 50), (3, "01", 40), (4, "11", 9)]
    last_year += [(6, "02", 10), (6, "03", -10)]
    this_year = [(1, "01", 130), (2, "05", 20), (3, "10", 9), (4, "09", 70)]
    this_year += [(5, "02", 15), (6, "02", 5)]
    dated_orders = [(2020, *order) for order in last_year] + [
        (2021, *order) for order in this_year
    ]
    orders = [
        (n, customer_id, 1, f"{y}-{m}-28", amount)
        for n, (y, customer_id, m, amount) in enumerate(dated_orders)
    ]
    bridge = territories.build_revenue_bridge(
        shop_with(sales_orders=orders), date(2021, 9, 30)
    )
    assert bridge.first().asDict() == {
        "territory_id": 1,
        "revenue_prior": 190,
        "gained": 15,
        "returned": 70,
        "lost": -40,
        "grown": 35,
        "shrunk": -30,
        "revenue_ytd": 240,
    }


def test_weight_sensitivity(shop):
    result = territories.compute_weight_sensitivity(
        shop, {"growth_score": 0.5, "customer_score": 0.3}
    )
    assert sorted(rows(result)) == [
        (1, "North US", 1, 1, 2),
        (2, "South US", 3, 2, 3),
        (3, "East CA", 2, 1, 2),
        (4, "West CA", 4, 2, 4),
    ]


def test_tier_shares_are_enforced_to_the_cent(shop):
    result = allocation.allocate_by_tier_shares(shop, 1000.1)
    assert sorted(
        rows(result, "territory_id", "investment_tier", "dollar_allocation")
    ) == [
        (1, "Tier 2: Steady Growth (40% of budget)", Decimal("400.04")),
        (2, "Tier 3: Maintain (20% of budget)", Decimal("200.02")),
        (3, "Tier 1: Aggressive Growth (35% of budget)", Decimal("350.04")),
        (4, "Tier 4: Monitor Only (5% of budget)", Decimal("50.00")),
    ]


def test_lapsed_value(shop):
    assert sorted(
        rows(
            segments.compute_lapsed_value(
                segments.assign_account_segments(shop, AS_OF), AS_OF
            )
        )
    ) == [
        ("North US", "Loyal Customers (Upsell)", 2, 450),
        ("West CA", "At Risk (Win Back)", 1, 40),
    ]


def test_segment_migration(shop):
    assert sorted(rows(segments.compute_segment_migration(shop, YEAR_END, AS_OF))) == [
        ("At Risk (Win Back)", "Loyal Customers (Upsell)", 1, 0),
        (
            "Big Spenders (Increase Frequency)",
            "Big Spenders (Increase Frequency)",
            1,
            0,
        ),
        ("New", "Big Spenders (Increase Frequency)", 1, 330),
        ("New", "Requires Attention", 1, 60),
        ("Promising (Develop)", "Loyal Customers (Upsell)", 1, 0),
        ("Requires Attention", "At Risk (Win Back)", 1, 0),
    ]


def test_segment_outcomes(more_orders):
    tables = more_orders((9, 2, 1, "2023-12-01", 25), (10, 2, 1, "2023-12-02", 99))
    assert sorted(rows(segments.compute_segment_outcomes(tables, YEAR_END, AS_OF))) == [
        ("At Risk (Win Back)", 1, 0.0, 0.0),
        ("Big Spenders (Increase Frequency)", 1, 0.0, 0.0),
        ("Promising (Develop)", 1, 1.0, 25.0),
        ("Requires Attention", 1, 0.0, 0.0),
    ]


def test_category_affinity(shop_with):
    result = affinity.compute_category_affinity(
        shop_with(order_lines=[*SAMPLE_TABLES["order_lines"], (8, 300, 1)])
    )
    expected = [
        (1, 2, 1, 2, 2, 1 / 2, 5 / 4),
        (1, 3, 1, 2, 3, 1 / 2, 5 / 6),
        (2, 1, 1, 2, 2, 1 / 2, 5 / 4),
        (3, 1, 1, 3, 2, 1 / 3, 5 / 6),
    ]
    assert_same_rows(rows(result), expected)


def test_next_best_category(shop):
    result = affinity.recommend_next_best_category(shop)
    assert sorted(rows(result)) == [(1, 2, 1, 0.5), (2, 1, 2, 0.5), (4, 1, 3, 0.5)]


def test_revenue_trend_fills_missing_months_with_zero(shop_with):
    tables = shop_with(order_lines=[(1, 100, 10), (4, 100, 50), (1, 200, 9)])
    assert_same_rows(
        rows(products.fit_product_revenue_trend(tables)), [(100, 3, 20.0, 0.0, 4 / 7)]
    )


def test_category_monthly_growth(shop_with):
    tables = shop_with(order_lines=[(5, 100, 10), (6, 100, 20), (6, 101, 5)])
    actual = sorted(rows(products.compute_category_monthly_growth(tables)))
    assert actual == [
        (1, date(2021, 12, 1), 10, None, None, 10),
        *[(1, date(2022, month, 1), 0, None, None, 10) for month in range(1, 12)],
        (1, date(2022, 12, 1), 25, 10, 1.5, 25),
    ]
