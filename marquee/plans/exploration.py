"""Exploration tables over the prepared rows.

Each job aggregates before it expands: genre strings are counted per
combination (or per movie) first and only the small result is split into
tokens, and per-movie scatter data is counted per (movie, rating) value
before means are attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import NO_GENRES, RATING_GRID, genre_tokens, is_whole_star, utc_year
from marquee.operators.ranking import head_and_tail, rank_by_frequency, rank_rows
from marquee.plans.common import prepared
from marquee.plans.sql_common import UTC_YEAR_SQL, with_prepared


def movie_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie, one row per distinct per-rating-value count, with the movie mean."""
    rows = prepared(spark, tables_dir)
    per_value = rows.groupBy("movie_id", "title", "release_year", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_s"))
    per_movie = per_value.groupBy("movie_id").agg((F.sum("_s") / F.sum("n")).alias("mean_rating"))
    points = per_value.select("movie_id", "title", "release_year", "n").distinct()
    return points.join(per_movie, "movie_id").select("movie_id", "title", "release_year", "n", "mean_rating")


MOVIE_RATING_PROFILE_SQL = with_prepared("""
, v AS (SELECT movie_id, title, release_year, rating, COUNT(*) AS n FROM prepared GROUP BY ALL),
mm AS (SELECT movie_id, AVG(rating) AS mean_rating FROM prepared GROUP BY movie_id)
SELECT DISTINCT v.movie_id, v.title, v.release_year, v.n, mm.mean_rating FROM v JOIN mm USING (movie_id)""")


def release_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir)
    return rows.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


RELEASE_YEAR_TREND_SQL = with_prepared("""
SELECT release_year, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating FROM prepared GROUP BY release_year""")


def variety_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir, movie_columns=False)
    return rows.groupBy("rating_variety").agg(F.count(F.lit(1)).alias("n_ratings"),
                                             F.count_distinct("user_id").alias("n_users"))


VARIETY_DISTRIBUTION_SQL = with_prepared("""
SELECT rating_variety, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users FROM prepared GROUP BY 1""")


def _variety_rating_grid(spark: SparkSession) -> DataFrame:
    """The 100 (variety 1..10, rating 0.5..5.0) cells, built from one range."""
    return spark.range(100).select(
        (F.floor(F.col("id") / 10) + 1).cast("bigint").alias("rating_variety"),
        ((F.col("id") % 10 + 1) / 2).alias("rating"),
    )


def variety_rating_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir, movie_columns=False)
    counts = rows.groupBy("rating_variety", "rating").agg(F.count(F.lit(1)).alias("n"))
    cells = _variety_rating_grid(spark).join(counts, ["rating_variety", "rating"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return cells.select("rating_variety", "rating", n.alias("n"), F.log1p(n).alias("log_n"))


VARIETY_RATING_HEATMAP_SQL = with_prepared("""
, grid AS (SELECT CAST(v AS BIGINT) AS rating_variety, r / 2.0 AS rating
           FROM range(1, 11) t1(v), range(1, 11) t2(r)),
c AS (SELECT rating_variety, rating, COUNT(*) AS n FROM prepared GROUP BY ALL)
SELECT g.rating_variety, g.rating, COALESCE(c.n, 0) AS n, ln(COALESCE(c.n, 0) + 1) AS log_n
FROM grid g LEFT JOIN c USING (rating_variety, rating)""")


def _rating_column_name(r: float) -> str:
    return "r" + f"{r:.1f}".replace(".", "_")


def variety_rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows (variety 1..10) by ten rating columns of counts, zeros filled."""
    rows = prepared(spark, tables_dir, movie_columns=False)
    wide = rows.groupBy("rating_variety").pivot("rating", RATING_GRID).agg(F.count(F.lit(1)))
    levels = spark.range(1, 11).select(F.col("id").alias("rating_variety"))
    out = levels.join(wide, "rating_variety", "left")
    cols = [F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("bigint").alias(_rating_column_name(r)) for r in RATING_GRID]
    return out.select("rating_variety", *cols)


VARIETY_RATING_MATRIX_SQL = with_prepared("""
, levels AS (SELECT CAST(v AS BIGINT) AS rating_variety FROM range(1, 11) t(v))
SELECT l.rating_variety, """ + ", ".join(
    f"COUNT(p.rating) FILTER (WHERE p.rating = {r}) AS {_rating_column_name(r)}" for r in RATING_GRID) + """
FROM levels l LEFT JOIN prepared p USING (rating_variety) GROUP BY l.rating_variety""")


def user_rating_values(spark: SparkSession, tables_dir: str, users: tuple[int, ...] = (1, 2)) -> DataFrame:
    """The distinct ratings of chosen users with row counts, and their number."""
    rows = prepared(spark, tables_dir).filter(F.col("user_id").isin(list(users)))
    per_value = rows.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    # at most ten values per user, so this window holds at most ten rows per user
    n_values = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return per_value.withColumn("n_values", n_values)


USER_RATING_VALUES_SQL = with_prepared("""
SELECT user_id, rating, COUNT(*) AS n_rows, ANY_VALUE(rating_variety) AS n_values
FROM prepared WHERE user_id IN (1, 2) GROUP BY user_id, rating""")


def genre_counts(rows: DataFrame) -> DataFrame:
    """Token frequencies: rows per combination, then split and summed (repeats count)."""
    combos = rows.filter(F.col("genres").isNotNull()).groupBy("genres").agg(F.count(F.lit(1)).alias("_n"))
    return (combos.select(F.explode(genre_tokens("genres")).alias("genre"), "_n")
            .groupBy("genre").agg(F.sum("_n").alias("n")))


def genre_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_by_frequency(genre_counts(prepared(spark, tables_dir)), "genre")
    return ranked.select("genre", "n", F.col("rank").cast("int"))


GENRE_TOKEN_COUNTS_SQL = """
, tok AS (SELECT unnest(string_split(genres, '|')) AS genre FROM prepared WHERE genres IS NOT NULL),
freq AS (SELECT genre, COUNT(*) AS n FROM tok GROUP BY genre),
ranked AS (SELECT genre, n, CAST(row_number() OVER (ORDER BY n DESC, genre COLLATE C ASC) AS INTEGER) AS rank
           FROM freq)"""

GENRE_FREQUENCIES_SQL = with_prepared(GENRE_TOKEN_COUNTS_SQL + "\nSELECT genre, n, rank FROM ranked")


def genre_combo_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir).filter(F.col("genres").isNotNull())
    freq = rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    return rank_by_frequency(freq, "genres").select("genres", "n", F.col("rank").cast("int"))


GENRE_COMBO_FREQUENCIES_SQL = with_prepared("""
, freq AS (SELECT genres, COUNT(*) AS n FROM prepared WHERE genres IS NOT NULL GROUP BY genres)
SELECT genres, n, CAST(row_number() OVER (ORDER BY n DESC, genres COLLATE C) AS INTEGER) AS rank FROM freq""")


def genre_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    combos = prepared(spark, tables_dir).groupBy("genres").agg(F.count(F.lit(1)).alias("_n"))
    return combos.agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("genres").isNotNull(), F.col("_n") * F.size(genre_tokens("genres")))),
                   F.lit(0)).cast("bigint").alias("n_genre_rows"),
        F.count(F.lit(1)).alias("n_combos"),
    )


GENRE_TOTALS_SQL = with_prepared("""
SELECT COUNT(*) AS n_rows,
       COALESCE(SUM(len(string_split(genres, '|'))), 0) AS n_genre_rows,
       COUNT(DISTINCT genres) + MAX(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_combos
FROM prepared""")


def titles_without_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir).filter(F.col("genres") == F.lit(NO_GENRES))
    return rows.groupBy("title").agg(F.count_distinct("movie_id").alias("n_movies"),
                                    F.count(F.lit(1)).alias("n_ratings"))


TITLES_WITHOUT_GENRE_SQL = with_prepared("""
SELECT title, COUNT(DISTINCT movie_id) AS n_movies, COUNT(*) AS n_ratings
FROM prepared WHERE genres = '(no genres listed)' GROUP BY title""")


def _lag(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lag", utc_year("ts") - F.col("release_year"))


def premature_rating_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    early = _lag(prepared(spark, tables_dir)).filter(F.col("lag") < 0)
    per_lag = early.groupBy("lag").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct negative lag in years: a small, bounded table
    return per_lag.withColumn("n_total", F.sum("n").over(Window.partitionBy()))


PREMATURE_RATING_AUDIT_SQL = with_prepared(f"""
, l AS (SELECT {UTC_YEAR_SQL} - release_year AS lag FROM prepared)
SELECT lag, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS n_total FROM l WHERE lag < 0 GROUP BY lag""")


def rating_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _lag(prepared(spark, tables_dir))
    return rows.groupBy("lag").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


RATING_LAG_DISTRIBUTION_SQL = with_prepared(f"""
SELECT {UTC_YEAR_SQL} - release_year AS lag, COUNT(*) AS n, AVG(rating) AS mean_rating FROM prepared GROUP BY 1""")


def genre_head_and_tail(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    ranked = rank_by_frequency(genre_counts(prepared(spark, tables_dir)), "genre")
    return head_and_tail(ranked, k).select("end", F.col("rank").cast("int"), "genre", "n")


GENRE_HEAD_AND_TAIL_SQL = with_prepared(GENRE_TOKEN_COUNTS_SQL + """
SELECT 'head' AS "end", rank, genre, n FROM ranked WHERE rank <= 5
UNION ALL SELECT 'tail', rank, genre, n FROM ranked WHERE rank > (SELECT MAX(rank) FROM ranked) - 5""")


def most_and_least_frequent_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = rank_by_frequency(genre_counts(prepared(spark, tables_dir)), "genre")
    ends = head_and_tail(ranked, 1)
    which = F.when(F.col("end") == "head", F.lit("most")).otherwise(F.lit("least"))
    return ends.select(which.alias("which"), "genre", "n")


MOST_AND_LEAST_FREQUENT_GENRE_SQL = with_prepared(GENRE_TOKEN_COUNTS_SQL + """
SELECT 'most' AS which, genre, n FROM ranked WHERE rank = 1
UNION ALL SELECT 'least', genre, n FROM ranked WHERE rank = (SELECT MAX(rank) FROM ranked)""")


def rating_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_value = prepared(spark, tables_dir, movie_columns=False).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # at most ten rating values, so the total is a window over ten rows
    return per_value.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


RATING_VALUE_FREQUENCIES_SQL = with_prepared("""
SELECT rating, COUNT(*) AS n, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM prepared GROUP BY rating""")


def ratings_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir, movie_columns=False).withColumn("year", utc_year("ts"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg((~is_whole_star("rating")).cast("double")).alias("half_star_share"))


RATINGS_PER_YEAR_SQL = with_prepared(f"""
SELECT {UTC_YEAR_SQL} AS year, COUNT(*) AS n, AVG(rating) AS mean_rating, COUNT(DISTINCT user_id) AS n_users,
       AVG(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM prepared GROUP BY 1""")


def movie_popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir)
    per_movie = rows.groupBy("movie_id", "title").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))
    return rank_rows(per_movie, [F.col("n_ratings").desc(), F.col("movie_id").asc()])


MOVIE_POPULARITY_RANK_SQL = with_prepared("""
, m AS (SELECT movie_id, ANY_VALUE(title) AS title, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users,
               AVG(rating) AS mean_rating FROM prepared GROUP BY movie_id)
SELECT *, row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank FROM m""")


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir, movie_columns=False)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"), F.max("rating_variety").alias("rating_variety"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.bool_and(is_whole_star("rating")).alias("whole_stars_only"))


USER_ACTIVITY_PROFILE_SQL = with_prepared("""
SELECT user_id, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS mean_rating,
       COUNT(DISTINCT rating) AS rating_variety, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       bool_and(rating = floor(rating)) AS whole_stars_only
FROM prepared GROUP BY user_id""")


def _distinct_tokens_per_movie(rows: DataFrame, *extra: str) -> DataFrame:
    """Per (movie, genres, extra...): rows and rating sum, exploded to distinct tokens."""
    per_movie = (rows.filter(F.col("genres").isNotNull())
                 .groupBy("movie_id", "genres", *extra)
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")))
    return per_movie.select("movie_id", *extra, "_n", "_s",
                            F.explode(F.array_distinct(genre_tokens("genres"))).alias("genre"))


def genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok = _distinct_tokens_per_movie(prepared(spark, tables_dir))
    return tok.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"))


GENRE_MEAN_RATINGS_SQL = with_prepared("""
, t AS (SELECT movie_id, rating, unnest(list_distinct(string_split(genres, '|'))) AS genre
        FROM prepared WHERE genres IS NOT NULL)
SELECT genre, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS mean_rating
FROM t GROUP BY genre""")


def genre_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tok = _distinct_tokens_per_movie(prepared(spark, tables_dir), "release_year")
    return tok.groupBy("genre", "release_year").agg(
        F.sum("_n").alias("n"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))


GENRE_YEAR_COUNTS_SQL = with_prepared("""
, t AS (SELECT release_year, rating, unnest(list_distinct(string_split(genres, '|'))) AS genre
        FROM prepared WHERE genres IS NOT NULL)
SELECT genre, release_year, COUNT(*) AS n, AVG(rating) AS mean_rating FROM t GROUP BY genre, release_year""")
