"""Sketch jobs: within their allowed error of exact answers."""

import os


from marquee.plans import approximate as ap
from marquee.plans.common import prepared
from tests.conftest import DATA_ROOT
from tests.helpers import assert_matches_sql, duck_rows


def test_raters_per_movie_within_error(spark):
    tables_dir = os.path.join(DATA_ROOT, "sf0.01")
    got = {r["movie_id"]: (r["n_ratings"], r["approx_users"]) for r in ap.approx_raters_per_movie(spark, tables_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(ap.EXACT_RATERS_PER_MOVIE_SQL, tables_dir)[1]}
    assert got.keys() == exact.keys()
    for m, (n, d) in exact.items():
        assert got[m][0] == n
        if d < 100:
            assert got[m][1] == d
        else:
            assert abs(got[m][1] - d) <= 0.1 * d


def test_quartiles_within_rank_error(spark):
    tables_dir = os.path.join(DATA_ROOT, "sf0.01")
    row = ap.approx_rating_quartiles(spark, tables_dir).first()
    ratings = sorted(r[0] for r in prepared(spark, tables_dir).select("rating").collect())
    n = len(ratings)
    assert row["n_rows"] == n and row["q1"] <= row["q2"] <= row["q3"]
    for q, p in ((row["q1"], 0.25), (row["q2"], 0.5), (row["q3"], 0.75)):
        lo = ratings.index(q)
        hi = n - 1 - ratings[::-1].index(q)
        assert lo - 0.005 * n <= p * n <= hi + 1 + 0.005 * n


def test_top_movies(spark):
    tables_dir = os.path.join(DATA_ROOT, "sf0.01")
    assert_matches_sql(ap.approx_top_movies(spark, tables_dir), ap.APPROX_TOP_MOVIES_SQL, tables_dir)
