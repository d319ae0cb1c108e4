"""Refreshed and evaluated recommendations against SQL that offers every movie to every user."""

import math
import os

import pytest

from marquee.operators.ranking import end_of_ties, join_ranked, reach_of_unseen


def test_reach_and_ties(spark):
    seen = spark.createDataFrame([(1, 1), (1, 2), (1, 4), (1, 9), (2, 7), (4, 1), (4, 2), (4, 3), (4, 4)], "user_id long, rank long")
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    # the third unseen rank: 3, 5, 6 for user 1
    assert {r.user_id: r.reach for r in reach_of_unseen(seen, users, 3, 10).collect()} == {1: 6, 2: 3, 3: 3, 4: 7}
    values = [5.0, 5.0, 4.0, 3.00001, 3.0, 2.99999, 1.0]
    ranked = spark.createDataFrame([(k + 1, v) for k, v in enumerate(values)], "rank long, s double")
    for run in (2, 3, 100):
        assert sorted((r.rank, r.end) for r in end_of_ties(ranked, "s", 1e-4, run=run).collect()) == [
            (1, 2), (2, 2), (3, 3), (4, 6), (5, 6), (6, 6), (7, 7)]


def test_users_of_one_rank_are_dealt_over_many_keys(spark):
    users = spark.range(3000).selectExpr("id AS user_id", "CASE WHEN id < 2900 THEN 1L ELSE id END AS rank")
    items = spark.range(1, 3001).selectExpr("id AS rank", "id * 10 AS movie_id")
    joined = join_ranked(users, items)
    assert sorted(map(tuple, joined.select("user_id", "movie_id").collect())) == [(u, 10 if u < 2900 else u * 10) for u in range(3000)]
    keys = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_spread" in keys.split("Join Inner")[1].split("\n")[0]
