"""Column expressions for reading raw text fields.

Every input of this library arrives as text: numbers, dates and flags are
only trusted after a strict pattern check. These helpers keep that check in
one place and stay inside Spark's JVM expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else. `\z` is the true
# end of input: `$` would also accept a trailing line break.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# ASCII digits only, no sign.
DIGITS_TEXT = r"^[0-9]+\z"
# A positive integer: optional plus, any leading zeros, then a non-zero digit.
POSITIVE_TEXT = r"^[+]?0*[1-9][0-9]*\z"

# One separator character for the two word splitters: a single space, or any
# one ASCII whitespace character (space, tab, line feed, carriage return,
# vertical tab, form feed).
SPACE = " "
WHITESPACE = "[ \\t\\n\\r\\x0B\\f]"

# The on-time files write a missing value as this text.
MISSING = "NA"


def as_col(c: Column | str) -> Column:
    """A column for a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def integer_of(c: Column | str, kind: str = "int") -> Column:
    """The integer value of text that is an optional sign and digits, else null.

    Values outside the range of ``kind`` are null as well.
    """
    c = as_col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(kind))


def digits_of(c: Column | str, kind: str = "bigint") -> Column:
    """The value of unsigned digit text, else null."""
    c = as_col(c)
    return F.when(c.rlike(DIGITS_TEXT), c.try_cast(kind))


def is_positive_text(c: Column | str) -> Column:
    """True when the text is an integer greater than zero, of any length."""
    return F.coalesce(as_col(c).rlike(POSITIVE_TEXT), F.lit(False))


def integer_or_zero(c: Column | str, kind: str = "int") -> Column:
    """Default-value cleaning: integer text keeps its value, anything else is 0."""
    return F.coalesce(integer_of(c, kind), F.lit(0).cast(kind))


def is_flag_set(c: Column | str) -> Column:
    """True only when the field is exactly ``1``; nulls are false."""
    return F.coalesce(as_col(c) == "1", F.lit(False))


def flag_of(c: Column | str) -> Column:
    """``1`` is true, ``0`` is false, anything else is null."""
    c = as_col(c)
    return F.when(c == "1", True).when(c == "0", False)


def text_or_missing(c: Column | str) -> Column:
    """The field as written, with null shown as ``NA``."""
    return F.coalesce(as_col(c), F.lit(MISSING))


def pad_left(c: Column | str, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width`` without ever truncating longer text."""
    c = as_col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def tokens_of(line: Column | str, separator: str) -> Column:
    """Split a line into tokens the way a line-oriented word counter does.

    ``separator`` is a regex matching one separator character. An empty line
    gives one empty token. Otherwise the trailing run of separators is removed;
    if nothing is left there is no token, else the rest is split at every
    single separator, so leading or adjacent separators give empty tokens.
    """
    line = as_col(line)
    stripped = F.regexp_replace(line, f"(?:{separator})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def trimmed_fields(line: Column | str) -> Column:
    """Trim leading and trailing whitespace, then split on whitespace runs."""
    t = F.regexp_replace(as_col(line), r"^\s+|\s+\z", "")
    return F.split(t, r"\s+", -1)


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """The calendar date of integer year, month and day, or null if there is none.

    Years run from 1 to 9999. The check is arithmetic, so no invalid date is
    ever handed to ``make_date`` (which raises under ANSI mode).
    """
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1))
    days = F.dayofmonth(F.last_day(first))
    return F.when(ok & (d <= days), F.make_date(y, m, d))


def dash_date_of(c: Column | str) -> Column:
    """Parse ``y-m-d`` text (unpadded month and day allowed) into a date, else null."""
    c = as_col(c)
    ok = c.rlike(r"^[0-9]+-[0-9]+-[0-9]+\z")
    parts = F.split(c, "-")
    y, m, d = (parts.getItem(i).try_cast("int") for i in range(3))
    return F.when(ok, date_from_parts(y, m, d))
