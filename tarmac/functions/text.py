"""Text column helpers: white space, code normalisation and digit scripts."""

from __future__ import annotations

import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove white space (any Unicode white space, tabs included) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_code(col: Column | str) -> Column:
    """Carrier, airport and station codes are compared trimmed and upper-cased."""
    return F.upper(strip_ws(col))


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII and its ASCII value.

    Built from the Unicode database, so month text written in any script's
    digits (full-width, Arabic-Indic, Devanagari, ...) reads as a number.
    """
    source, target = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


def ascii_digits(col: Column | str) -> Column:
    """Map decimal digits of every script onto '0'..'9'."""
    c = F.col(col) if isinstance(col, str) else col
    source, target = _digit_table()
    return F.translate(c, source, target)


def contains_any(col: Column, needles: list[str] | tuple[str, ...]) -> Column:
    """True when the text contains any of the substrings (null stays null)."""
    return reduce(lambda a, b: a | b, [col.contains(n) for n in needles])


def utc_clock(column) -> F.Column:
    """The time as a UTC clock shows it, so that date parts don't follow the session's zone."""
    return F.to_utc_timestamp(column, F.current_timezone())
