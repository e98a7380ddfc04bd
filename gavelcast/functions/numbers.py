"""Numeric parsing and rounding that never fail on malformed values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when
from pyspark.sql.types import DataType, StringType

# Stricter than Spark's casts, which also accept strings not intended as numbers, such as "2015d" or "0x1p3".
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity; nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def whole_number(text: Column) -> Column:
    """Parse digits with optional sign and padding as a 32-bit integer; return null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def to_finite_double(value: Column, data_type: DataType) -> Column:
    """Cast a numeric or string column to double; unparseable and non-finite values become null."""
    if isinstance(data_type, StringType):
        value = when(value.rlike(DECIMAL_PATTERN), value)
    return finite_or_null(value.try_cast("double"))


def round_to_cents(value: Column) -> Column:
    """Round to two decimals in double arithmetic, ties to even; non-finite results are null.

    ``bround`` rounds the decimal representation instead, so its result differs for values such as 1.015.
    """
    return finite_or_null(rint(value * 100) / 100)
