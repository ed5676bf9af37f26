"""Guarded arithmetic and lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def percent(part: Column, whole: Column) -> Column:
    """``part * 100.0 / whole``, 0.0 for an empty whole."""
    return safe_div(part.cast("double") * 100.0, whole)


def parse_double(text: Column) -> Column:
    """Lenient text-to-double: surrounding blanks ignored, unparseable text is null.

    ``nan``/``NaN`` parse as NaN and ``inf`` as infinity, so callers decide
    how to treat them.
    """
    return F.trim(text).try_cast("double")


def parse_long(text: Column) -> Column:
    """Text to a whole number; decimals such as ``12.0`` are accepted when integral."""
    as_double = parse_double(text)
    return F.when(as_double.isNotNull() & ~F.isnan(as_double)
                  & (as_double == F.floor(as_double))
                  & (F.abs(as_double) < 9.0e18), as_double.cast("long"))


def finite_or_zero(value: Column) -> Column:
    """Null, NaN and infinite values become 0.0."""
    return (F.when(value.isNull() | F.isnan(value)
                   | (value == float("inf")) | (value == float("-inf")), F.lit(0.0))
            .otherwise(value))

