"""Laws of the stratified hold-out and the cold-start repair."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.functions.columns import ceil_fraction
from marquee.operators.split import quartile_breaks, repair_cold_start, stratified_holdout, stratum_of
from marquee.plans import splitting
from marquee.plans.common import prepared
from tests.conftest import DATA_ROOT

COLS = "user_id bigint, movie_id bigint, rating double"


def test_cold_start_hand_case(spark):
    kept = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0), (3, 30, 3.0)]
    held = [(1, 30, 4.5), (2, 30, 2.0), (3, 20, 2.5), (1, 40, 3.0), (4, 10, 2.0), (4, 20, 1.0)]
    rows = [r + (False,) for r in kept] + [r + (True,) for r in held]
    df = spark.createDataFrame(rows, COLS + ", held boolean")
    out = repair_cold_start(df).collect()
    by_split = Counter(r["split"] for r in out)
    assert by_split == {"train": 9, "test": 3}
    assert {(r["user_id"], r["movie_id"]) for r in out if r["split"] == "test"} == {(1, 30), (2, 30), (3, 20)}


def bag(rows):
    return Counter(tuple(r) for r in rows)


def check_exact_holdout(df, flagged, value="rating"):
    breaks = quartile_breaks(df, value)
    strata = flagged.withColumn("_s", stratum_of(F.col(value), breaks))
    got = {r["_s"]: (r["n"], r["h"]) for r in strata.groupBy("_s").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("held").alias("h")).collect()}
    for s, (n, h) in got.items():
        assert h == ceil_fraction(n, 1, 10), (s, n, h)
    assert bag(flagged.drop("held").collect()) == bag(df.collect())


def test_exact_counts_and_bag_on_history(spark):
    rows = prepared(spark, os.path.join(DATA_ROOT, "sf0.01"))
    flagged = stratified_holdout(rows, "outer:1")
    check_exact_holdout(rows, flagged)


def test_same_split_at_any_partitioning(spark):
    rows = prepared(spark, os.path.join(DATA_ROOT, "sf0.01"))
    a = stratified_holdout(rows.repartition(3), "outer:1").filter("held").collect()
    b = stratified_holdout(rows.repartition(17, "movie_id"), "outer:1").filter("held").collect()
    assert bag(a) == bag(b)
    c = stratified_holdout(rows, "inner:1").filter("held").collect()
    assert bag(a) != bag(c)


def test_hot_group_of_copies(spark):
    # made-up rows: one row repeated 3000 times among 900 distinct rows
    distinct = [(u, u % 37, float(1 + u % 9) / 2 + 0.5) for u in range(900)]
    rows = distinct + [(5000, 1, 3.0)] * 3000
    df = spark.createDataFrame(rows, COLS)
    flagged = stratified_holdout(df, "salt")
    check_exact_holdout(df, flagged)
    copies = flagged.filter("user_id = 5000 AND held").count()
    assert 200 < copies < 400  # a tenth of them, give or take chance


def test_copies_are_drawn_apart(spark):
    # made-up rows: 4,000 pairs of identical rows; a random tenth parts 18% of them
    df = spark.range(4000).selectExpr("id AS user_id", "id % 50 AS movie_id", "CAST(id % 9 + 1 AS double) / 2 AS rating")
    flagged = stratified_holdout(df.union(df), "salt")
    check_exact_holdout(df.union(df), flagged)
    parted = flagged.groupBy("user_id").agg(F.count_if("held").alias("n")).filter("n = 1").count()
    assert 600 < parted < 840


def test_rows_without_value_and_empty_tables_stay(spark):
    rows = spark.createDataFrame([(1, 2, None), (1, 2, None), (3, 4, 5.0)], COLS)
    assert bag(stratified_holdout(rows, "salt").collect()) == {(1, 2, None, False): 2, (3, 4, 5.0, True): 1}
    assert stratified_holdout(rows.limit(0), "salt").collect() == []


@pytest.mark.parametrize("sf", ["0.01", "odd"])
def test_nested_holdout_laws(spark, sf):
    tables_dir = os.path.join(DATA_ROOT, "odd" if sf == "odd" else f"sf{sf}")
    nested = splitting.nested_holdout(spark, tables_dir)
    rows = nested.collect()
    prep = prepared(spark, tables_dir).collect()
    assert bag(tuple(r)[:-1] for r in rows) == bag(tuple(r) for r in prep)
    train_users = {r["user_id"] for r in rows if r["split"] == "train"}
    train_movies = {r["movie_id"] for r in rows if r["split"] == "train"}
    dev_users = train_users | {r["user_id"] for r in rows if r["split"] == "test"}
    dev_movies = train_movies | {r["movie_id"] for r in rows if r["split"] == "test"}
    assert all(r["user_id"] in train_users and r["movie_id"] in train_movies for r in rows if r["split"] == "test")
    assert all(r["user_id"] in dev_users and r["movie_id"] in dev_movies for r in rows if r["split"] == "validation")
    counts = Counter(r["split"] for r in rows)
    assert counts["validation"] > 0 and counts["test"] > 0
    summary = splitting.split_summary(spark, tables_dir).collect()
    assert sum(r["n_rows"] for r in summary) == len(prep)


def test_prepared_rows_are_shuffled_once(spark):
    from marquee.operators.prepare import prepare_ratings, user_rating_variety, with_variety
    from marquee.operators.split import number_copies
    rows = spark.createDataFrame([(1, 10, 0.5, 7), (1, 10, 0.5, 7), (1, 20, 5.0, 8), (2, 10, 3.0, 9)], COLS + ", ts bigint")
    movies = spark.createDataFrame([(10, "A (1999)", "Drama")], "movie_id bigint, title string, genres string")
    got = prepare_ratings(number_copies(with_variety(rows)), movies, keep=("copy",))
    want = {r["user_id"]: r["rating_variety"] for r in user_rating_variety(rows).collect()}
    assert bag(got.select("user_id", "movie_id", "rating_variety", "copy", "release_year").collect()) == {
        (1, 10, want[1], 1, 1999): 1, (1, 10, want[1], 2, 1999): 1, (1, 20, want[1], 1, None): 1, (2, 10, want[2], 1, 1999): 1}
    plan = with_variety(rows).groupBy("user_id", "movie_id", "rating", "ts", "rating_variety").count()
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_fits_write_only_the_held_rows_of_a_hold_out(spark, tmp_path):
    from marquee.plans.model_run import RatingModelRun
    from marquee.session import StageStore
    ratings = spark.range(3000).selectExpr("id % 100 AS user_id", "id % 37 AS movie_id", "1 + CAST(id % 5 AS double) AS rating", "id AS ts")
    movies = spark.range(37).selectExpr("id AS movie_id", "'A (1999)' AS title", "'Drama' AS genres")
    run = RatingModelRun(spark, StageStore(spark, "held-rows", root=str(tmp_path)), lambda: (ratings, movies))
    assert run.labelled.count() == 3000
    assert spark.read.parquet(run.store.path_of("outer_held")).count() == 300
    assert not run.store.has("holdout") and not run.store.has("train_test")


def test_copies_are_numbered_in_the_sort_that_counts_the_variety(spark):
    from marquee.operators.prepare import with_variety
    rows = spark.createDataFrame([(1, 10, 0.5, 7), (1, 10, 0.5, 7), (1, 20, 5.0, 8), (2, 10, 3.0, 9)], COLS + ", ts bigint")
    got = with_variety(rows, "copy")
    assert bag(got.select("user_id", "movie_id", "copy", "rating_variety").collect()) == {
        (1, 10, 1, 2): 1, (1, 10, 2, 2): 1, (1, 20, 1, 2): 1, (2, 10, 1, 1): 1}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1 and "Aggregate" not in plan


def _small_run(spark, root):
    from marquee.plans.model_run import RatingModelRun
    from marquee.session import StageStore
    ratings = spark.range(3000).selectExpr("id % 100 AS user_id", "id % 37 AS movie_id", "1 + CAST(id % 5 AS double) AS rating", "id AS ts")
    movies = spark.range(37).selectExpr("id AS movie_id", "'A (1999)' AS title", "'Drama' AS genres")
    return RatingModelRun(spark, StageStore(spark, "bucketed", root=str(root)), lambda: (ratings, movies))


def test_the_sets_of_a_run_are_grouped_by_user_without_moving(spark, tmp_path):
    run = _small_run(spark, tmp_path)
    for rows in (run.prepared, run.development, run.train):
        plan = rows.groupBy("user_id").agg(F.sum("rating"))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan


def test_another_session_reads_the_bucketed_stages(spark, tmp_path):
    want = bag(_small_run(spark, tmp_path).train.collect())
    for table in spark.catalog.listTables():
        if spark.sql(f"DESCRIBE EXTENDED {table.name}").where(F.col("data_type").contains(str(tmp_path))).count():
            spark.sql(f"DROP TABLE {table.name}")  # a new session has no such table; its files stay
    again = _small_run(spark, tmp_path)
    assert bag(again.train.collect()) == want
    assert "Exchange hashpartitioning" not in again.train.groupBy("user_id").count()._jdf.queryExecution().executedPlan().toString()
