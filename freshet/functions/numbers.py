"""Exact integer arithmetic, for results that must not depend on floating-point error.

Money is represented as integer cents in 38-digit decimals. Exceeding 38 digits raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"


def widen_to_decimal(number: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal so that sums and products do not overflow.

    Compare the result only with integers: at maximum precision, Spark would round a fractional
    operand first.
    """
    return (col(number) if isinstance(number, str) else number).cast("decimal(38,0)")


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return widen_to_decimal(amount * 100)


def from_cents(cents: Column, money_type: str = PRICE_TYPE) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") * expr("0.01")).cast(money_type)


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero; null for a zero divisor."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def floor_quotient(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive constant, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round to the nearest integer, half away from zero; null for a zero divisor."""
    abs_dividend = F.abs(widen_to_decimal(dividend))
    abs_divisor = F.abs(widen_to_decimal(divisor))
    sign = when((dividend < 0) != (divisor < 0), -1).otherwise(1)
    return sign * truncated_quotient(abs_dividend * 2 + abs_divisor, abs_divisor * 2)


def rounded_mean_price(total: Column, count: Column) -> Column:
    """Return the mean price rounded to the cent, half away from zero; null if there are no prices.

    The quotient keeps ten digits beyond the cent, enough to correctly round any mean of fewer
    than ten billion prices.
    """
    return F.round(try_divide(total.cast("decimal(28,2)"), count), 2).cast(PRICE_TYPE)


def rounded_sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the sample standard deviation of integers, rounded to an integer; null if count < 2.

    A floating-point square root can round the wrong way near .5, so it only supplies the integer
    part. An exact comparison of squared integers decides whether to round up.
    """
    numerator = widen_to_decimal(count) * sum_squares - total * total
    denominator = widen_to_decimal(count) * (count - 1)
    stddev_floor = floor(
        sqrt(try_divide(numerator.cast("double"), denominator.cast("double")))
    )
    twice_midpoint = widen_to_decimal(stddev_floor * 2 + 1)
    return stddev_floor + (
        twice_midpoint * twice_midpoint * denominator <= numerator * 4
    ).cast("int")
