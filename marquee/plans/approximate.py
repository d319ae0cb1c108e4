"""Sketch-based dashboards over the prepared rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.common import prepared
from marquee.plans.sql_common import with_prepared

# HyperLogLog++ relative standard deviation for distinct raters.
DISTINCT_RSD = 0.01
# Below this estimate a movie's distinct raters are counted exactly; with 1%
# relative error, no movie with fewer than 100 raters can estimate above it.
EXACT_BELOW = 200
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ratings and estimated distinct raters per movie.

    Raters are estimated with mergeable HyperLogLog++ sketches, which are
    combined map-side, so a movie holding a large share of the rows is never
    gathered in one task.  Movies whose estimate is small are recounted
    exactly from their own rows only, so counts below 100 are exact.
    """
    rows = prepared(spark, tables_dir, movie_columns=False).select("movie_id", "user_id")
    sketch = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                          F.approx_count_distinct("user_id", DISTINCT_RSD).alias("_a"))
    small = sketch.filter(F.col("_a") < EXACT_BELOW).select("movie_id")
    exact = (rows.join(small, "movie_id", "left_semi").select("movie_id", "user_id").distinct()
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_exact")))
    out = sketch.join(exact, "movie_id", "left")
    est = F.least(F.coalesce(F.col("_exact"), F.col("_a")), F.col("n_ratings")).cast("double")
    return out.select("movie_id", "n_ratings", est.alias("approx_users"))


# The exact answer the estimate is held to: ratings and distinct raters per movie.
EXACT_RATERS_PER_MOVIE_SQL = with_prepared("""
SELECT movie_id, COUNT(*) AS n_ratings, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS approx_users
FROM prepared GROUP BY movie_id""")


def approx_rating_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating quartiles from a mergeable quantile summary (values present in the data)."""
    rows = prepared(spark, tables_dir, movie_columns=False)
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "n_rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))


def approx_top_movies(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most-rated movies.

    Counts come from one partially aggregated shuffle, which at any scale
    costs about as much as a scan, so the board's counts are exact, well
    inside the allowed error.  The top k is taken per partition and merged.
    """
    counts = prepared(spark, tables_dir, movie_columns=False).groupBy("movie_id").agg(F.count(F.lit(1)).alias("approx_n"))
    top = counts.orderBy(F.col("approx_n").desc(), F.col("movie_id").asc()).limit(k)
    # k rows at most: ranking them needs no distribution
    rank = F.row_number().over(Window.orderBy(F.col("approx_n").desc(), F.col("movie_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "movie_id", "approx_n")


APPROX_TOP_MOVIES_SQL = with_prepared("""
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, movie_id) AS INTEGER) AS rank, movie_id,
       COUNT(*) AS approx_n
FROM prepared GROUP BY movie_id ORDER BY rank LIMIT 100""")
