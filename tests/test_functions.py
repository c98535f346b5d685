"""Test boundary cases of the numeric, date, text formatting and labelling functions."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from salesvane.functions import dates, labels, numbers, text
from tests.support import rows


def evaluate_expression(spark, expression, cases: list[tuple], data_type: str) -> list:
    """Evaluate the expression for each case, with its values cast to `data_type` as columns a, b, c and d."""
    string_columns = [
        [None if v is None else str(v) for v in column] for column in zip(*cases)
    ]
    table = pa.table(
        {
            name: pa.array(column, pa.string())
            for name, column in zip("abcd", string_columns)
        }
    )
    typed_df = spark.createDataFrame(table).select(
        *(col(n).cast(data_type) for n in table.column_names)
    )
    return [value for (value,) in rows(typed_df.select(expression))]


def check(spark, expression, expected: dict, data_type: str) -> None:
    cases = [case if isinstance(case, tuple) else (case,) for case in expected]
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, cases, data_type)))
        == expected
    )


def round_exact_quotient(
    numerator: Decimal, denominator: Decimal, places: int
) -> Fraction | None:
    if denominator == 0:
        return None
    scaled = Fraction(numerator) / Fraction(denominator) * 10**places
    magnitude = math.floor(abs(scaled) + Fraction(1, 2))
    return Fraction(-magnitude if scaled < 0 else magnitude, 10**places)


amount_strategy = st.decimals(-(10**14), 10**14, places=4)


@pytest.mark.parametrize("places", [0, 2, 4, 8])
@settings(max_examples=5, deadline=None, database=None)
@given(
    cases=st.lists(
        st.tuples(amount_strategy, amount_strategy), min_size=40, max_size=40
    )
)
@example(
    cases=[
        (Decimal(num), Decimal(10**k)) for num in (5, -5, "4.9999") for k in range(15)
    ]
)
@example(cases=[(Decimal("4999999.9999"), Decimal(10**9)), (Decimal(1), Decimal(0))])
def test_rounded_ratio_avoids_double_rounding(spark, places, cases):
    actual = evaluate_expression(
        spark, numbers.rounded_ratio("a", "b", places), cases, "decimal(38,4)"
    )
    assert actual == [round_exact_quotient(num, denom, places) for num, denom in cases]


def test_equivalent_fractions_give_same_ratio(spark):
    cases = {
        ("0.3", 3): 0.1,
        ("0.1", 1): 0.1,
        ("0.07", "0.7"): 0.1,
        (1, 0): None,
        (None, 1): None,
    }
    check(spark, numbers.ratio("a", "b"), cases, "decimal(38,4)")


def test_growth_preserves_sign_of_negative_base(spark):
    cases = {(150, 100): 0.5, (50, -100): -1.5, (5, 0): None}
    check(spark, numbers.growth("a", "b"), cases, "decimal(19,4)")


def test_currency_text(spark):
    cases = {
        "1234.565": "$1,234.57",
        "0.125": "$0.13",
        "-5": "-$5.00",
        "-0.001": "$0.00",
        "-0.005": "-$0.01",
        "999999999999999.995": "$1,000,000,000,000,000.00",
        None: None,
    }
    check(spark, text.currency_text("a"), cases, "decimal(19,4)")


def test_percent_text(spark):
    cases = {
        "0.1234": "12.34%",
        "0.00125": "0.13%",
        "-0.1": "-10.00%",
        "-0.00004": "0.00%",
        "11": "1,100.00%",
        None: None,
    }
    check(spark, text.percent_text("a"), cases, "decimal(19,6)")


def test_parse_percent(spark):
    cases = {"1,100.00%": 11, "-0.01%": Decimal("-0.0001"), "n/a": None, None: None}
    check(spark, text.parse_percent("a"), cases, "string")


def test_date_diffs_count_calendar_boundaries_not_elapsed_time(spark):
    two_minutes = ("2001-01-31 23:59", "2001-02-01 00:01")
    nearly_a_month = ("2001-03-01 00:00", "2001-03-31 23:59")
    reversed_range = ("2002-01-01", "2001-12-31")
    expected_days = {two_minutes: 1, nearly_a_month: 30, reversed_range: -1}
    expected_months = {two_minutes: 1, nearly_a_month: 0, reversed_range: -1}
    check(spark, dates.calendar_days_between("a", "b"), expected_days, "timestamp_ntz")
    check(
        spark, dates.calendar_months_between("a", "b"), expected_months, "timestamp_ntz"
    )


def test_date_range_includes_entire_end_date(spark):
    cases = {
        datetime(2024, 12, 31, 23, 59, 59, 999999): False,
        datetime(2025, 1, 1): True,
        datetime(2025, 9, 30, 23, 59, 59, 999999): True,
        datetime(2025, 10, 1): False,
    }
    check(
        spark,
        dates.is_in_date_range("a", date(2025, 1, 1), date(2025, 9, 30)),
        cases,
        "timestamp_ntz",
    )


def test_shift_months_handles_leap_day_and_year_rollover():
    assert dates.shift_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert dates.shift_months(date(2024, 12, 1), 1) == date(2025, 1, 1)


def test_value_takes_precedence_over_recency_in_segments(spark):
    cases = {
        (3, 3, 1): "Champions (Retain & Reward)",
        (3, 2, 0): "Champions (Retain & Reward)",
        (3, 1, 1): "Big Spenders (Increase Frequency)",
        (2, 3, 1): "Loyal Customers (Upsell)",
        (1, 3, 1): "Promising (Develop)",
        (2, 2, 1): "At Risk (Win Back)",
        (1, 1, 0): "Requires Attention",
    }
    check(
        spark,
        labels.classify_value_segment(col("a"), col("b"), col("c") == 1),
        cases,
        "int",
    )


def test_classify_quadrant(spark):
    cases = {
        (True, True): "Star (High Revenue, High Growth)",
        (True, False): "Cash Cow (High Revenue, Low Growth)",
        (False, True): "Question Mark (Low Revenue, High Growth)",
        (False, False): "Dog (Low Revenue, Low Growth)",
        (True, None): "Dog (Low Revenue, Low Growth)",
    }
    check(spark, labels.classify_quadrant(col("a"), col("b")), cases, "boolean")


def test_strategy_thresholds_are_exclusive(spark):
    cases = {
        ("75.01", "75.01", 0, 0): "Accelerate Investment",
        (100, "49.99", 0, 0): "Improve Operational Efficiency",
        ("24.99", 0, 0, "75.01"): "Market Saturation - Diversify",
        (25, 0, "49.99", 100): "Focus on Customer Acquisition",
        (75, 100, 50, 0): "Balanced Growth Strategy",
        (100, 50, 50, 0): "Balanced Growth Strategy",
        (0, 0, 50, 75): "Balanced Growth Strategy",
    }
    check(spark, labels.recommend_strategy(*map(col, "abcd")), cases, "decimal(5,2)")


def test_tier_and_priority_lower_bounds_are_inclusive(spark):
    tiers = {
        14: "Tier 1: Aggressive Growth (35% of budget)",
        13: "Tier 2: Steady Growth (40% of budget)",
        11: "Tier 2: Steady Growth (40% of budget)",
        8: "Tier 3: Maintain (20% of budget)",
        7: "Tier 4: Monitor Only (5% of budget)",
    }
    priorities = {
        10: "High Priority (Top 25%)",
        5: "Medium Priority",
        4: "Low Priority",
    }
    check(spark, labels.investment_tier("a"), tiers, "int")
    check(spark, labels.classify_cross_sell_priority("a", lit(10.0)), priorities, "int")
