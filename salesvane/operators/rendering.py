"""Report rendering: sort by the raw values, then format them for display."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from salesvane.functions.numbers import ColumnOrName, as_column, rounded_ratio
from salesvane.functions.text import (
    CURRENCY_PLACES,
    PERCENT_PLACES,
    currency_text,
    percent_text,
)


@dataclass(frozen=True)
class ReportColumn:
    """A report column's value expression and its display formatter."""

    value: Column
    display: Callable[[str], Column] = as_column


def format_currency(
    amount: ColumnOrName, per: ColumnOrName | None = None
) -> ReportColumn:
    """Format an amount, or the exact quotient ``amount / per``, like ``$1,234.57``."""
    value = (
        as_column(amount)
        if per is None
        else rounded_ratio(amount, per, CURRENCY_PLACES)
    )
    return ReportColumn(value, currency_text)


def format_percent(part: ColumnOrName, of: ColumnOrName | None = None) -> ReportColumn:
    """Format a fraction, or the exact quotient ``part / of``, like ``12.34%``."""
    value = as_column(part) if of is None else rounded_ratio(part, of, PERCENT_PLACES)
    return ReportColumn(value, percent_text)


def format_percent_change(current: str, baseline: str) -> ReportColumn:
    """Format the change from ``baseline`` to ``current`` as a percentage."""
    return format_percent(as_column(current) - as_column(baseline), of=baseline)


def render_report(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    /,
    **columns: ReportColumn | ColumnOrName,
) -> DataFrame:
    """Sort ``df`` by ``order_by``, then select and format ``columns`` in the order given.

    The sort uses the raw input values and may reference columns that are not in the output.
    Sorting the formatted strings would put ``$100.00`` before ``$9.00``.
    """
    specs = {
        name: (
            column
            if isinstance(column, ReportColumn)
            else ReportColumn(as_column(column))
        )
        for name, column in columns.items()
    }
    sorted_df = df.orderBy(*order_by).select(
        *(spec.value.alias(name) for name, spec in specs.items())
    )
    return sorted_df.select(
        *(spec.display(name).alias(name) for name, spec in specs.items())
    )
