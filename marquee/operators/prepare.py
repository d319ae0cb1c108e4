"""Building the analysis table from the rating history and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import clean_title, is_valid_rating, release_year

PREPARED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "release_year", "rating_variety"]


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach title and genres to every rating; unknown movies keep nulls.

    A left join on ``movie_id``.  No broadcast hint: the planner broadcasts
    the catalogue only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise falls back to a
    sort-merge join whose skewed partitions (a movie holding a large share of
    ratings) adaptive execution splits.
    """
    cat = movies.select("movie_id", "title", "genres")
    return ratings.join(cat, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "title", "genres")


def user_rating_variety(ratings: DataFrame, user: str = "user_id", rating: str = "rating") -> DataFrame:
    """Per user: row count and number of distinct rating values.

    Grouping first by (user, rating) collapses a heavy user's rows map-side
    to at most ten per partition before the shuffle by user.
    """
    per_value = ratings.groupBy(user, rating).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(user).agg(
        F.sum("_n").alias("n_ratings"),
        F.count(F.lit(1)).alias("rating_variety"),
    )


def with_variety(ratings: DataFrame, copy_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add each user's number of distinct star values to valid ratings, moving every rating once, by its user.

    ``copy_col`` counts the copies of each distinct row from 1.  One sort serves both, and no table of a
    task's rows is kept in memory.  The result is hashed by user, into ``partitions`` if given.
    """
    stars = "shiftleft(1, CAST(2 * rating AS INT))"
    moved = ratings.repartition(partitions, "user_id") if partitions else ratings.repartition("user_id")
    if copy_col:
        keys = ["user_id", *[c for c in ratings.columns if c != "user_id"]]
        moved = moved.withColumn(copy_col, F.row_number().over(Window.partitionBy(*keys).orderBy("user_id")).cast("long"))
    return moved.withColumn(
        "rating_variety", F.expr(f"CAST(bit_count(bit_or({stars}) OVER (PARTITION BY user_id)) AS BIGINT)"))


def with_release_year(df: DataFrame, title: str = "title") -> DataFrame:
    """Add ``release_year`` from the title suffix and strip the suffix from the title."""
    # withColumns evaluates both against the input row, so the year reads the unstripped title.
    return df.withColumns({"release_year": release_year(title), title: clean_title(title)})


def prepare_ratings(ratings: DataFrame, movies: DataFrame | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The prepared rows: valid ratings with movie attributes and rating variety.

    Keeps rows whose rating is one of the ten star values (repeats stay),
    joins the catalogue, derives release year and cleaned title, and puts
    each user's number of distinct rating values on every row.  Without
    ``movies`` the movie columns are left out, and so is their join.  Columns of
    ``ratings`` named in ``keep`` stay.  A ``rating_variety`` that the ratings
    already have (``with_variety``) is kept.
    """
    valid = ratings.filter(is_valid_rating("rating"))
    if "rating_variety" not in ratings.columns:
        variety = user_rating_variety(valid).select("user_id", "rating_variety")
        valid = valid.join(variety, "user_id", "left")
    if movies is None:
        return valid.select("user_id", "movie_id", "rating", "ts", "rating_variety", *keep)
    # title parsing runs once per movie, before the catalogue meets the ratings
    return with_movies(valid, with_release_year(movies.select("movie_id", "title", "genres")), keep)


def with_movies(ratings: DataFrame, catalogue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ratings with their variety and, from a catalogue with release years, the columns of their movies."""
    return ratings.join(catalogue, "movie_id", "left").select(*PREPARED_COLUMNS, *keep)
