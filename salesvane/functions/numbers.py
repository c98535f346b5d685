"""Arithmetic helpers for monetary values.

Amounts are summed as decimals, so results do not depend on partitioning. Ratios are computed with
a single division of exact values, and division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide

ColumnOrName = Column | str
Number = int | float | Decimal

MONEY_TOTAL_TYPE = "decimal(38,4)"

# Spark rounds the quotient of two 38-digit decimals to this scale, using HALF_UP.
_QUOTIENT_SCALE = 6


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(value) if isinstance(value, str) else value


def exact(number: Number) -> Decimal:
    """Convert a number to Decimal via its string form, so 0.1 has no floating-point error."""
    return Decimal(format(Decimal(str(number)), "f"))


def cast_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for monetary totals."""
    return as_column(amount).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts, or null if it has no non-null amounts."""
    return cast_money(F.sum(amount))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 4) -> Column:
    """Divide two exact numbers with up to ``scale`` decimal places, returning an unrounded double.

    Both operands are scaled to integers before the cast to double. Equal fractions therefore give
    identical doubles and tie in rankings, which 0.3 / 3 and 0.1 / 1 otherwise would not.
    """
    scale_factor = Decimal(10**scale)
    dividend, divisor = (
        (as_column(operand) * scale_factor).cast("double")
        for operand in (numerator, denominator)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return try_divide(dividend, divisor) + 0.0


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exact quotient rounded once to ``scale`` decimal places, using HALF_UP.

    The operands are scaled so that the implicit rounding in Spark's decimal division happens at
    the target digit. This avoids double rounding, which would turn 0.00499999 into 0.01.
    """
    operand_type = f"decimal(38,{_QUOTIENT_SCALE})"
    dividend = (as_column(numerator) * Decimal(10**scale)).cast(operand_type)
    divisor = (as_column(denominator) * Decimal(10**_QUOTIENT_SCALE)).cast(operand_type)
    scaled_quotient = try_divide(dividend, divisor).cast(
        f"decimal(28,{_QUOTIENT_SCALE})"
    )
    return (scaled_quotient * Decimal(10) ** (_QUOTIENT_SCALE - scale)).cast(
        f"decimal(28,{scale})"
    )


def growth(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the unrounded growth rate, ``(current - base) / base``."""
    return ratio(as_column(current) - as_column(base), base)


def rounded_growth(current: ColumnOrName, base: ColumnOrName, scale: int) -> Column:
    """Return the growth rate rounded exactly to ``scale`` decimal places."""
    return rounded_ratio(as_column(current) - as_column(base), base, scale)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", numerator, lit(denominator))
