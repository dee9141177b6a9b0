"""Identity and derived-label expressions for movie rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unique_key(title: Column, year: Column, director: Column, year_style: str = "float") -> Column:
    """A movie's identity text: title, year and director joined by '_'.

    ``year_style='float'`` writes the year as '2009.0', ``'int'`` as '2009'.
    A NULL title or director is written 'None' and a NULL year 'nan', so the
    key itself is never NULL. Parts are used verbatim: no trimming, case
    folding or escaping of '_'.
    """
    if year_style == "float":
        year_text = F.concat(year.cast("string"), F.lit(".0"))
    elif year_style == "int":
        year_text = year.cast("string")
    else:
        raise ValueError(f"year_style must be 'float' or 'int', not {year_style!r}")
    return F.concat(
        F.coalesce(title, F.lit("None")),
        F.lit("_"),
        F.coalesce(year_text, F.lit("nan")),
        F.lit("_"),
        F.coalesce(director, F.lit("None")),
    )


def main_genre(genres: Column) -> Column:
    """Text before the first '|' (all of it if none); 'unknown' for NULL."""
    return F.coalesce(F.substring_index(genres, "|", 1), F.lit("unknown"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
