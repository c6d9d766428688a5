"""Exact arithmetic on monetary amounts.

Amounts are summed as decimals, so a total does not depend on how the rows are partitioned.
They are rounded once, for presentation, and only then cast to double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The type of a sum of amounts. Casting nested sums back to it leaves precision for arithmetic.
TOTAL_TYPE = DecimalType(28, 4)


def round_to_cents(amount: Column | str) -> Column:
    """Round an exact amount to two decimal places (half away from zero) and cast to double."""
    return F.round(amount, 2).cast("double")


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly and round to cents. Return null if there are no non-null values."""
    return round_to_cents(F.sum(amount))


def sum_units(column: str) -> Column:
    """Sum integers, returning null if there are no non-null values or the total overflows a long.

    An extreme quantity nulls only its own group instead of failing a report or blocking a stream.
    Partial sums are wider than 64 bits, so the result does not depend on row order.
    """
    return F.sum(F.col(column).cast("decimal(38,0)")).try_cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, *, percent: bool = False
) -> Column:
    """Return the ratio or percentage rounded once to two decimals, or null on division by zero.

    Plain decimal division rounds at its own scale, which can turn 0.004999... into 0.005 and cause
    a double-rounding error. Subtracting the remainder first truncates to thousandths instead,
    which never changes the rounded result.
    """
    factor = F.lit(100_000 if percent else 1_000).cast(DecimalType(6, 0))
    dividend = numerator.cast(TOTAL_TYPE) * factor
    divisor = denominator.cast(TOTAL_TYPE)
    thousandths = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return round_to_cents(thousandths / 1_000)
