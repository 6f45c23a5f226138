"""Strict number parsing and arithmetic that never throws in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    replace,
    rint,
    trim,
    try_divide,
    when,
)

# Spark's casts also accept forms such as "1d" and "0x1p3", so validate the text before casting.
_DECIMAL_PATTERN = r"^[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?\z"
_INTEGER_PATTERN = r"^-?[0-9]++\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Null out NaN and infinities. Spark sorts NaN above all numbers, so it would pass thresholds."""
    return when(F.abs(value) < float("inf"), as_column(value))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal, allowing an exponent and surrounding spaces; null if invalid."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage such as "0.5", "0.50%" or " 0.50 %" as 0.5; null if invalid."""
    return parse_decimal(replace(as_column(text).cast("string"), lit("%")))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as `data_type`; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null on division by zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return as_column(value) - pmod(value, lit(step))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def one_if(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if false or null. Sum it to count matching rows."""
    return when(condition, 1).otherwise(0).cast("bigint")


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Scale, round half to even and scale back, as NumPy does. Never returns negative zero."""
    scale = 10.0**digits
    return rint(as_column(value) * scale) / scale + 0.0
