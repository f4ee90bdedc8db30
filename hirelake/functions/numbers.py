"""Strict number parsing and rounding with correct tie-breaking."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, rint, rlike, try_divide, when

from hirelake.functions import ColumnOrName
from hirelake.functions.text import strip

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null if the text is invalid.

    A sign, an exponent and surrounding whitespace are allowed. Unlike a plain cast, this rejects
    ``NaN``, ``inf``, ``0x1p3`` and ``15d``.
    """
    stripped = strip(text)
    return when(
        rlike(stripped, lit(_DECIMAL)), finite_or_null(stripped.try_cast("double"))
    )


def round_to_bigint(number: ColumnOrName) -> Column:
    """Round to the nearest ``bigint``, with ties away from zero."""
    return F.round(number).cast("bigint")


def divide_to_one_decimal(
    numerator: Column, denominator: ColumnOrName, half_even: bool = False
) -> Column:
    """Divide and round to one decimal place, returning null on division by zero.

    Ties round away from zero, or to even if ``half_even`` is set. The quotient is computed in
    tenths so that ties are exactly representable in binary: ``1.5`` is, but ``0.15`` is not.
    """
    tenths = try_divide((numerator * 10).cast("double"), denominator)
    return (rint(tenths) if half_even else F.round(tenths)) / 10


def percentage(part: Column, total: ColumnOrName, half_even: bool = False) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return divide_to_one_decimal(part * 100, total, half_even)


def percentage_where(condition: Column, half_even: bool = False) -> Column:
    """Aggregate: return the percentage of rows that meet the condition, to one decimal place."""
    return percentage(count_if(condition), count("*"), half_even)


def mean_one_decimal(number: ColumnOrName, half_even: bool = False) -> Column:
    """Aggregate: return the mean of the non-null values, to one decimal place."""
    return divide_to_one_decimal(F.sum(number), count(number), half_even)
