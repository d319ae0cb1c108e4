"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from marquee.functions.columns import (
    RATING_GRID,
    clean_title,
    genre_tokens,
    is_valid_rating,
    release_year,
    utc_year,
)

__all__ = ["RATING_GRID", "clean_title", "genre_tokens", "is_valid_rating", "release_year", "utc_year"]
