"""Text expressions that stay inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character: ASCII white space, every space separator
# (no-break spaces included), line and paragraph separators, and the
# information separators and NEL that Unicode also counts as white space.
UNICODE_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"

# Characters that carry a meaning in a Java regular expression.
_REGEX_META = r"([\\\[\]{}()*+?.^$|])"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalize_name(col: Column) -> Column:
    """Header name to column name: strip, lower-case, each single space to '_'.

    Runs of spaces are not collapsed ('A  B' becomes 'a__b').
    """
    return F.replace(F.lower(strip_unicode(col)), F.lit(" "), F.lit("_"))


def like_contains_regex(text: Column) -> Column:
    """Regular expression equal to SQL ``LIKE '%' || text || '%'``.

    '%' in the text matches any run of characters and '_' any one character;
    every other character, a backslash included, is literal. The expression
    is unanchored, so a regex search stands for the surrounding '%'s; DOTALL
    lets wildcards cross line breaks as LIKE does.
    """
    escaped = F.regexp_replace(text, _REGEX_META, r"\\$1")
    wild = F.replace(F.replace(escaped, F.lit("%"), F.lit(".*")), F.lit("_"), F.lit("."))
    return F.concat(F.lit("(?s)"), wild)


def has_non_ascii(col: Column) -> Column:
    """True when the text holds any code point above U+007F."""
    return col.rlike(r"[^\x00-\x7F]")
