"""Numeric column helpers: rounding, guarded ratios and lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as archive and report feeds write it, after white space
# and '+' signs are removed: optional minus, digits with an optional fraction,
# optional exponent. Anything else ('M', 'VRB', 'NaN', '1d') is not a number.
_DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` places the way NumPy and pandas do.

    The value is scaled, rounded to the nearest whole number with ties to
    even (``rint``), and scaled back, which keeps the work inside codegen.
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column | str) -> Column:
    """Round to a whole number with ties away from zero for positive values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c + F.lit(0.5))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or null when the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def nan_to_null(col: Column | str) -> Column:
    """Turn NaN into SQL NULL; Spark orders NaN above every number otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def zero_fill(col: Column | str) -> Column:
    """Null or NaN become 0.0."""
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def number_text(col: Column | str) -> Column:
    """Feed text prepared for parsing: white space trimmed at both ends, every '+' deleted."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit("+"), F.lit(""))


def parse_number(text: Column) -> Column:
    """A prepared text as a double when it is a decimal number, else null."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def lenient_number(col: Column | str) -> Column:
    """Read feed text as a double: trim, delete every '+', else null."""
    return parse_number(number_text(col))
