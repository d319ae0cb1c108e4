"""Edge cases of the column functions, parsers and small operators."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.functions.columns import clean_title, genre_tokens, release_year, utc_year
from marquee.operators.ranking import head_and_tail, rank_by_frequency
from marquee.plans import exploration, modelling
from tests.conftest import DATA_ROOT

TITLES = [("A (1995)", 1995, "A "), ("B /1984/", 1984, "B "), ("C (1999) ", None, "C (1999) "),
          ("2001: D (1968)", 1968, "2001: D "), ("E (aka F) (2003)", 2003, "E (aka F) "),
          ("D (2001-2004)", None, "D (2001-2004)"), ("G", None, "G"), (None, None, None)]


def test_release_year_and_clean_title(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    got = [(r[0], r[1]) for r in df.select(release_year("title"), clean_title("title")).collect()]
    assert got == [(y, c) for _, y, c in TITLES]


def test_utc_year_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(946684800,), (-1,), (0,)], "ts long")
        assert [r[0] for r in df.select(utc_year("ts")).collect()] == [2000, 1969, 1970]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_genre_tokens_keep_empty_and_repeats(spark):
    df = spark.createDataFrame([("A|B",), ("A||A",), ("",), (None,)], "genres string")
    assert [r[0] for r in df.select(genre_tokens("genres")).collect()] == [["A", "B"], ["A", "", "A"], [""], None]


def test_rounding_half_to_even(spark):
    assert spark.range(1).select(F.bround(F.lit(0.0625), 3)).first()[0] == pytest.approx(0.062)


def test_head_and_tail_overlap(spark):
    freq = spark.createDataFrame([("a", 3), ("b", 2), ("c", 2)], "genre string, n long")
    ranked = rank_by_frequency(freq, "genre")
    assert [(r["genre"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [("a", 1), ("b", 2), ("c", 3)]
    assert head_and_tail(ranked, 5).count() == 6


def test_movie_profile_example(spark):
    # made-up tables: one movie rated 5, 5, 4, 3
    work = tempfile.mkdtemp(prefix="marquee-profile-")
    spark.createDataFrame([(1, 9, 5.0, 1), (2, 9, 5.0, 1), (3, 9, 4.0, 1), (4, 9, 3.0, 1)],
                          "user_id long, movie_id long, rating double, ts long").write.parquet(f"{work}/ratings.parquet")
    spark.createDataFrame([(9, "M (2000)", "A")], "movie_id long, title string, genres string") \
        .write.parquet(f"{work}/movies.parquet")
    rows = sorted((r["n"], r["mean_rating"]) for r in exploration.movie_rating_profile(spark, work).collect())
    assert rows == [(1, 4.25), (2, 4.25)]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [exploration.genre_frequencies,
                                 exploration.movie_popularity_rank, modelling.model_comparison,
                                 ])
def test_no_python_in_plans(spark, job):
    df = job(spark, os.path.join(DATA_ROOT, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
