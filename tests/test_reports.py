"""Check the six reports and their options against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from salesvane.plans import reports, segments
from tests.small_tables import SAMPLE_TABLES, make_df
from tests.support import rows

AS_OF = date(2023, 12, 1)
BOTTOM_QUARTILE_LABEL = "Bottom Quartile (Bottom 25%)"


def truncate_labels(records: list[tuple], *column_indexes: int) -> list[tuple]:
    """Truncate the labels at the given column indexes to their first word."""
    return [
        tuple(v.split()[0] if i in column_indexes else v for i, v in enumerate(row))
        for row in records
    ]


def test_territory_quartiles(shop):
    assert rows(reports.territory_quartiles(shop)) == [
        (
            "East CA",
            "50.00%",
            "Top Quartile (Top 25%)",
            "$2,200.00",
            "Top Quartile (Top 25%)",
        ),
        ("Isle GB", "20.00%", "Third Quartile", "$300.00", BOTTOM_QUARTILE_LABEL),
        ("North US", "20.00%", "Second Quartile", "$600.00", "Third Quartile"),
        (
            "South US",
            "-10.00%",
            BOTTOM_QUARTILE_LABEL,
            "$100.00",
            BOTTOM_QUARTILE_LABEL,
        ),
        ("West CA", None, BOTTOM_QUARTILE_LABEL, "$500.00", "Second Quartile"),
    ]


def test_product_growth_matrix(shop):
    assert truncate_labels(rows(reports.product_growth_matrix(shop)), 4) == [
        ("Bikes", "Road", "$225.00", "75.00%", "Star"),
        ("Frames", "Frame", "$90.00", "50.00%", "Dog"),
        ("Socks", "Sock", "$15.00", "25.00%", "Dog"),
    ]


@pytest.mark.parametrize(
    ("options", "classes"),
    [
        ({"threshold_grain": "product_year"}, ["Cash", "Dog", "Dog"]),
        ({"p": 0.5}, ["Star", "Star", "Dog"]),
    ],
)
def test_product_growth_matrix_options(shop, options, classes):
    report = reports.product_growth_matrix(shop, **options)
    assert [
        label.split()[0] for (label,) in rows(report, "product_classification")
    ] == classes


def test_account_segments(shop):
    accounts_df = segments.assign_account_segments(shop, AS_OF)
    columns = [
        "customer_id",
        "territory",
        "revenue_tertile",
        "frequency_tertile",
        "customer_segment",
    ]
    assert truncate_labels(sorted(rows(accounts_df, *columns)), 4) == [
        (1, "North US", 2, 3, "Loyal"),
        (1, "South US", 3, 1, "Big"),
        (2, "North US", 2, 3, "Loyal"),
        (3, "East CA", 3, 1, "Big"),
        (4, "West CA", 1, 2, "At"),
        (5, "East CA", 1, 2, "Requires"),
    ]


@pytest.mark.parametrize(
    ("as_of", "lapse_months", "at_risk"),
    [(AS_OF, 12, ["West CA"]), (AS_OF, 13, []), (None, 12, ["East CA", "West CA"])],
)
def test_at_risk_segment_depends_on_as_of_date_and_lapse_months(
    shop, as_of, lapse_months, at_risk
):
    report_rows = rows(reports.customer_segments(shop, as_of, lapse_months))
    assert [row[0] for row in report_rows if row[3] == "At Risk (Win Back)"] == at_risk


def test_cross_sell_priority(shop):
    assert truncate_labels(rows(reports.cross_sell_priority(shop)), 4) == [
        ("East CA", 2, 2, "$781.25", "High"),
        ("North US", 2, 2, "$781.25", "High"),
        ("West CA", 2, 2, "$781.25", "High"),
        ("South US", 1, 1, "$375.00", "Medium"),
    ]


def test_cross_sell_options(shop):
    by_category_df = reports.cross_sell_priority(
        shop, threshold_grain="territory_category"
    )
    assert set(rows(by_category_df, "opportunity_priority")) == {
        ("High Priority (Top 25%)",)
    }
    bikes_only_df = reports.cross_sell_priority(shop, min_margin=150, multiplier=0.01)
    assert set(rows(bikes_only_df, "total_potential_revenue")) == {("$1.63",)}
    assert reports.cross_sell_priority(shop, min_margin=1000).isEmpty()


def test_potential_revenue_is_rounded_only_once(spark, shop):
    # The mean margins are repeating decimals (thirds), but 2.5 times their sum is exactly 757.505.
    prices = {10: "101.0001", 20: "101.0001", 30: "101.0058"}
    products = [
        (n + i, "P", n, p, 0)
        for n in prices
        for i, p in enumerate([prices[n], 101, 101])
    ]
    tables = shop.replacing(
        products=make_df(spark, "products", products),
        order_lines=make_df(
            spark, "order_lines", [(6, product[0], 1) for product in products]
        ),
    )
    report = reports.cross_sell_priority(tables)
    assert ("West CA", 3, "$757.51") in [
        (row[0], row[1], row[3]) for row in rows(report)
    ]


def test_purchase_in_another_territory_closes_cross_sell_gap(spark, shop):
    orders_df = make_df(
        spark,
        "sales_orders",
        [*SAMPLE_TABLES["sales_orders"], (9, 2, 2, "2023-07-01", 10)],
    )
    report = reports.cross_sell_priority(shop.replacing(sales_orders=orders_df))
    assert ("South US", 2, 2, "$781.25", "High Priority (Top 25%)") in rows(report)


def test_territory_scorecard(shop):
    assert truncate_labels(rows(reports.territory_scorecard(shop)), 2) == [
        ("East CA", 75, "Accelerate", "50.00%", "$2,200.00", 1, "$1,000.00"),
        ("North US", Decimal("73.34"), "Balanced", "20.00%", "$600.00", 2, "$1,000.00"),
        ("South US", Decimal("18.33"), "Focus", "-10.00%", "$100.00", 1, "$330.00"),
        ("West CA", Decimal("8.33"), "Focus", None, "$500.00", 1, "$40.00"),
    ]


def test_scorecard_options(shop):
    order_grain_df = reports.territory_scorecard(shop, revenue_grain="order")
    assert rows(order_grain_df, "opportunity_score_0to100", "total_revenue") == [
        (80, "$500.00"),
        (70, "$450.00"),
        (Decimal("21.67"), "$330.00"),
        (Decimal("8.33"), "$40.00"),
    ]
    diversity_only_df = reports.territory_scorecard(
        shop, weights={"diversity_score": 1}
    )
    assert rows(diversity_only_df, "region", "opportunity_score_0to100")[0] == (
        "North US",
        100,
    )


def test_budget_allocation(shop):
    report = reports.budget_allocation(shop)
    columns = [
        "customer_acquisition_cost",
        "current_roi",
        "dollar_allocation",
        "projected_return",
    ]
    assert rows(report, "region", *columns) == [
        ("East CA", "$100.00", "1,100.00%", "$5,800,000.00", "$63,800,000.00"),
        ("North US", "$300.00", "100.00%", "$2,280,000.00", "$2,280,000.00"),
        ("South US", "$800.00", "12.50%", "$1,400,000.00", "$175,000.00"),
        ("West CA", "$0.00", None, "$520,000.00", None),
    ]
    assert [tier[5] for (tier,) in rows(report, "investment_tier")] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_budget_options(shop):
    report = reports.budget_allocation(shop, budget=1000.5, reward_low_cac=True)
    assert rows(report, "region", "recommended_allocation", "dollar_allocation") == [
        ("East CA", "62.20%", "$622.31"),
        ("North US", "20.70%", "$207.10"),
        ("West CA", "7.80%", "$78.04"),
        ("South US", "9.30%", "$93.05"),
    ]


@pytest.mark.parametrize(
    ("report", "options"),
    [
        (reports.product_growth_matrix, {"threshold_grain": "year"}),
        (reports.product_growth_matrix, {"p": 75}),
        (reports.cross_sell_priority, {"threshold_grain": "category"}),
        (reports.territory_scorecard, {"revenue_grain": "invoice"}),
        (reports.territory_scorecard, {"weights": {"luck_score": 1}}),
    ],
)
def test_invalid_options_raise_value_error(shop, report, options):
    with pytest.raises(ValueError):
        report(shop, **options)
