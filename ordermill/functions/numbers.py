"""Division and rounding that are deterministic regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, coalesce, lit, try_divide, when

MONEY_TOTAL_TYPE = "decimal(22,2)"


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round an exact ratio half away from zero to two decimal places; null for a zero denominator.

    Rounding a decimal quotient would round twice, since the division already rounds.
    """
    abs_denominator = F.abs(denominator).cast("bigint")
    hundredths = integer_divide(
        F.abs(numerator) * 200 + abs_denominator, abs_denominator * 2
    )
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return when(denominator != 0, sign * hundredths * lit(Decimal("0.01")))


def rounded_mean(value: Column) -> Column:
    """Aggregate function: return the mean of doubles, rounded half away from zero to two places.

    Floating-point summation error is removed first, so an exact tie such as 0.285 always rounds up.
    """
    return F.round(avg(value).cast("decimal(30,12)"), 2)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the mean of the non-null values, weighted by ``weight``."""
    effective_weight = when(value.isNotNull(), weight)
    return try_divide(F.sum(value.cast("double") * weight), F.sum(effective_weight))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
