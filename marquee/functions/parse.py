"""Typed reading of raw feed text.

Every raw value is text as written in the CSV file. A value exactly equal to
one of the missing tokens is NULL in every column; numeric columns accept
surrounding white space, a sign, a fraction and an exponent, and any other
text becomes NULL; whole-number columns keep whole values only, so '2009.0'
reads as 2009 and '2009.5' as NULL. Text columns are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import MISSING_TOKENS, MOVIE_TYPES, WHOLE_COLUMNS, DECIMAL_COLUMNS

# A decimal number with optional sign, fraction and exponent, padded by ASCII
# white space; group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# A plain integer, read without a detour through double precision.
INTEGER_PATTERN = r"^[+-]?\d+$"


def is_missing_token(raw: Column) -> Column:
    """True when the raw text is exactly one of the missing-value tokens."""
    return raw.isin(MISSING_TOKENS)


def _number_text(raw: Column) -> Column:
    return F.regexp_extract(raw, NUMBER_PATTERN, 1)


def parse_double(raw: Column) -> Column:
    """Raw text to double; NULL for missing tokens and for non-numbers."""
    return double_from_number(number_text(raw))


def parse_whole(raw: Column) -> Column:
    """Raw text to bigint; NULL unless the text is a whole number."""
    return whole_from_number(number_text(raw))


def parse_text(raw: Column) -> Column:
    """Raw text kept verbatim, except that missing tokens become NULL."""
    return F.when(~is_missing_token(raw), raw)


def number_text(raw: Column) -> Column:
    """The number inside a raw value ('' when it is a token or not a number).

    Typing in two steps (this, then :func:`double_from_number` or
    :func:`whole_from_number`) lets a projection evaluate the pattern once
    per value.
    """
    return F.when(~is_missing_token(raw), _number_text(raw)).otherwise(F.lit(""))


def double_from_number(num: Column) -> Column:
    """Double from :func:`number_text` output (NULL for '')."""
    return F.when(num != "", num.try_cast("double"))


def whole_from_number(num: Column) -> Column:
    """Bigint from :func:`number_text` output: whole values only."""
    as_double = num.try_cast("double")
    return F.when(num == "", F.lit(None).cast("bigint")).when(
        num.rlike(INTEGER_PATTERN), num.try_cast("bigint")
    ).when(
        (F.floor(as_double) == as_double) & (F.abs(as_double) < F.lit(9.2e18)),
        as_double.cast("bigint"),
    )


def parse_column(name: str, raw: Column) -> Column:
    """Typed value of one of the 28 movie columns."""
    if name in WHOLE_COLUMNS:
        return parse_whole(raw)
    if name in DECIMAL_COLUMNS:
        return parse_double(raw)
    if name in MOVIE_TYPES:
        return parse_text(raw)
    raise KeyError(f"not a movie column: {name}")
