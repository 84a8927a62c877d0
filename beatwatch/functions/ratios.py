"""Safe division, and rounding that avoids floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from beatwatch.functions.columns import as_column


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal, since products of row counts can overflow 64 bits."""
    return as_column(value).cast("decimal(38,0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(ratio(numerator, denominator), lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    """Divide two non-negative integers with exact half-up rounding. Return null for x/0."""
    scale = 10**digits
    divisor = to_wide_decimal(denominator)
    scaled_quotient = call_function(
        "div", to_wide_decimal(numerator) * (2 * scale) + divisor, divisor * 2
    )
    return when(divisor > 0, scaled_quotient / float(scale))
