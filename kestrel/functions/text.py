"""Text column expressions shared by the line-oriented jobs.

Trimming follows the JVM convention of removing every character with code point 32 or
below from both ends (so tabs and carriage returns go too); Spark's ``trim`` only
removes spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: code points 0 to 32.
_CTL = r"[\x00-\x20]"

# A decimal number: optional sign, digits with an optional fraction or a fraction
# alone, and an optional exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# What the JVM's double parser accepts as a number once trimmed, without type
# suffixes or hex: a decimal number, or a signed NaN or Infinity.
NUMERIC_TEXT_PATTERN = r"^([+-]?(NaN|Infinity)|" + DECIMAL_PATTERN + r")\z"

# An integer: optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A word: a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def trim_ctl(c: Column | str) -> Column:
    """Remove characters with code point <= 32 from both ends."""
    return F.regexp_replace(_col(c), rf"\A{_CTL}+|{_CTL}+\z", "")


def is_numeric_text(c: Column | str) -> Column:
    """True when the trimmed text parses as a double (NaN and Infinity included)."""
    return trim_ctl(c).rlike(NUMERIC_TEXT_PATTERN)


def is_decimal(c: Column | str) -> Column:
    return _col(c).rlike("^" + DECIMAL_PATTERN + r"\z")


def decimal_or_null(c: Column | str) -> Column:
    """The text as a double when it is a decimal number, else null."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def integer_or_null(c: Column | str, type_: str = "bigint") -> Column:
    """The text as an integer of ``type_`` when it is sign and digits and fits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_))


def split_dropping_trailing_empty(c: Column | str, sep: str) -> Column:
    """Split at a literal separator and drop trailing empty fields, as the JVM's
    ``String.split`` does.  ``sep`` must be free of regex metacharacters."""
    stripped = F.regexp_replace(_col(c), rf"({sep})+\z", "")
    return F.split(stripped, sep)


def field(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, null when absent."""
    return F.get(arr, i)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
