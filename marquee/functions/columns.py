"""Column expressions for ratings, titles, genres and times.

All are compositions of built-in Spark functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten valid star values: 0.5 to 5.0 in steps of 0.5 (all exact in binary).
RATING_GRID: list[float] = [k / 2 for k in range(1, 11)]

# A release year is four ASCII digits at the very end of a title, opened by
# "(" or "/" and closed by ")" or "/".  ``\z`` is the absolute end of input:
# Java's ``$`` would also match before a final line terminator.
YEAR_SUFFIX = r"[/(]([0-9]{4})[/)]\z"

# The marker a catalogue uses for a movie without genres.
NO_GENRES = "(no genres listed)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(c: str | Column = "rating") -> Column:
    """True for one of the ten valid star values; false for null or off-grid."""
    return F.coalesce(_col(c).isin(RATING_GRID), F.lit(False))


def release_year(title: str | Column = "title") -> Column:
    """The year suffix of a title as INT, or null when there is none."""
    return F.regexp_extract(_col(title), YEAR_SUFFIX, 1).try_cast("int")


def clean_title(title: str | Column = "title") -> Column:
    """The title without its six-character year suffix; the blank before it stays."""
    return F.regexp_replace(_col(title), YEAR_SUFFIX, "")


def utc_year(ts: str | Column = "ts") -> Column:
    """Calendar year of Unix seconds in UTC, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(_col(ts) / 86400).cast("int")))


def genre_tokens(genres: str | Column = "genres") -> Column:
    """The ``|``-separated tokens of a genres string, empty tokens kept; null stays null."""
    return F.split(_col(genres), r"\|", -1)


def is_whole_star(c: str | Column = "rating") -> Column:
    return _col(c) == F.floor(_col(c))


def ceil_fraction(n: int, numerator: int, denominator: int) -> int:
    """ceil(n * numerator / denominator) in exact integer arithmetic."""
    return -((-n * numerator) // denominator)
