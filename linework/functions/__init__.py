"""Column-level helpers shared by every job."""

from linework.functions.text import (
    DIGITS_TEXT,
    INTEGER_TEXT,
    MISSING,
    SPACE,
    WHITESPACE,
    as_col,
    dash_date_of,
    date_from_parts,
    digits_of,
    flag_of,
    integer_of,
    integer_or_zero,
    is_flag_set,
    is_positive_text,
    pad_left,
    text_or_missing,
    tokens_of,
    trimmed_fields,
)

__all__ = [
    "DIGITS_TEXT",
    "INTEGER_TEXT",
    "MISSING",
    "SPACE",
    "WHITESPACE",
    "as_col",
    "dash_date_of",
    "date_from_parts",
    "digits_of",
    "flag_of",
    "integer_of",
    "integer_or_zero",
    "is_flag_set",
    "is_positive_text",
    "pad_left",
    "text_or_missing",
    "tokens_of",
    "trimmed_fields",
]
