"""Locale-independent text formatting and parsing. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, replace, when

from salesvane.functions.numbers import ColumnOrName, as_column

CURRENCY_PLACES = 2
PERCENT_PLACES = 4


def territory_label() -> Column:
    """Concatenate the territory name and country code into the label used in reports."""
    return concat("territory_name", lit(" "), "country_code")


def currency_text(amount: ColumnOrName) -> Column:
    """Format an amount like ``$1,234.57`` or ``-$5.00``, rounding HALF_UP. Zero is unsigned."""
    # Round with a cast, because format_number would use HALF_EVEN.
    rounded = as_column(amount).cast(f"decimal(38,{CURRENCY_PLACES})")
    prefix = when(rounded < 0, "-$").otherwise("$")
    return concat(prefix, format_number(F.abs(rounded), CURRENCY_PLACES))


def percent_text(fraction: ColumnOrName) -> Column:
    """Format a fraction like ``12.34%`` for 0.1234 or ``1,100.00%`` for 11, rounding HALF_UP."""
    rounded = as_column(fraction).cast(f"decimal(34,{PERCENT_PLACES})")
    return concat(format_number(rounded * 100, PERCENT_PLACES - 2), lit("%"))


def remove_substrings(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each literal substring."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return as_column(text)


def strip_percent_formatting(text: ColumnOrName) -> Column:
    """Remove the percent sign and thousands separators from a percentage string."""
    return remove_substrings(text, "%", ",")


def parse_percent(text: ColumnOrName) -> Column:
    """Parse a percentage string into a decimal fraction, returning null if it is invalid."""
    percentage = strip_percent_formatting(text).try_cast(
        f"decimal(28,{PERCENT_PLACES - 2})"
    )
    return (percentage / 100).cast(f"decimal(28,{PERCENT_PLACES})")
