"""Hand-computed cases for the ordered effect fit, shrinkage rules and scoring."""

import pytest
from pyspark.sql import functions as F

from marquee.operators import effects as fx

TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0), (3, 30, 3.0)]
TEST = [(1, 30, 4.5), (2, 30, 2.0), (3, 20, 2.5)]
SPECS = [("movie", "movie_id"), ("user", "user_id")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def effects_of(fitted, j, idx=0):
    return {r[0]: r[2] for r in fx.effect_rows(fitted, j, idx).collect()}


def rmse(spark, fitted, idx=0):
    rows = fx.sweep_rmse(frame(spark, TEST), fitted).collect()
    return {r["lambda_idx"]: r["rmse"] for r in rows}[idx]


@pytest.mark.parametrize("row_effects", [2, 1, 0])
def test_plain_fit_hand_case(spark, row_effects):
    fitted = fx.fit_effects(frame(spark, TRAIN), fx.plain_specs(SPECS), [0.0], row_effects=row_effects)
    assert fitted.mu == pytest.approx(3.5)
    assert effects_of(fitted, 0) == pytest.approx({10: 0.5, 20: -0.5, 30: -0.5})
    assert effects_of(fitted, 1) == pytest.approx({1: 1.0, 2: -0.5, 3: -0.5})
    assert rmse(spark, fitted) == pytest.approx(0.408248, abs=1e-6)


@pytest.mark.parametrize("row_effects", [2, 0])
def test_shrunken_sum_hand_case(spark, row_effects):
    fitted = fx.fit_effects(frame(spark, TRAIN), fx.regularized_specs(SPECS, last_rule="sum"), [1.0],
                            row_effects=row_effects)
    assert effects_of(fitted, 0) == pytest.approx({10: 3 / 8, 20: -1 / 3, 30: -1 / 4})
    assert effects_of(fitted, 1) == pytest.approx({1: 47 / 72, 2: -25 / 72, 3: -3 / 8})
    assert rmse(spark, fitted) == pytest.approx(0.647238, abs=1e-6)


def test_mean_over_n_plus_lambda_for_last_effect(spark):
    fitted = fx.fit_effects(frame(spark, TRAIN), fx.regularized_specs(SPECS), [1.0])
    assert effects_of(fitted, 1) == pytest.approx({1: 47 / 144, 2: -25 / 144, 3: -3 / 16})
    assert rmse(spark, fitted) == pytest.approx(0.864344, abs=1e-6)


def test_sweep_equals_single_fits(spark):
    grid = fx.lambda_grid(21)
    sweep = fx.fit_effects(frame(spark, TRAIN), fx.regularized_specs(SPECS), grid)
    for idx in (0, 7, 20):
        single = fx.fit_effects(frame(spark, TRAIN), fx.regularized_specs(SPECS), [grid[idx]])
        for j in range(2):
            assert effects_of(sweep, j, idx) == pytest.approx(effects_of(single, j))
        assert rmse(spark, sweep, idx) == pytest.approx(rmse(spark, single), rel=1e-12)


def test_unseen_key_gives_null_prediction(spark):
    fitted = fx.fit_effects(frame(spark, TRAIN), fx.plain_specs(SPECS), [0.0])
    unseen = frame(spark, [(9, 10, 3.0), (1, 99, 3.0)])
    preds = fx.predict(unseen, fitted).collect()
    assert all(r["prediction"] is None for r in preds)
    scores = fx.step_scores(unseen, fitted).orderBy("step").collect()
    assert [r["n_missing"] for r in scores] == [0, 1, 2]


def test_null_key_is_a_category(spark):
    rows = spark.createDataFrame([(1, None, 4.0), (2, None, 2.0), (3, 5, 3.0)], "user_id bigint, release_year int, rating double")
    fitted = fx.fit_effects(rows, fx.plain_specs([("release_year", "release_year")]), [0.0], row_effects=0)
    eff = {r[0]: r[2] for r in fx.effect_rows(fitted, 0).collect()}
    assert eff == pytest.approx({None: 0.0, 5: 0.0})
    preds = fx.predict(spark.createDataFrame([(7, None, 1.0)], rows.schema), fitted).collect()
    assert preds[0]["prediction"] == pytest.approx(3.0)


def test_null_rating_is_rejected(spark):
    with pytest.raises(ValueError):
        fx.fit_effects(frame(spark, [(1, 10, None)]), fx.plain_specs(SPECS))


def test_training_rmse_never_rises(spark):
    fitted = fx.fit_effects(frame(spark, TRAIN), fx.plain_specs(SPECS), [0.0])
    scores = [r["rmse"] for r in fx.step_scores(frame(spark, TRAIN), fitted).orderBy("step").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(scores, scores[1:]))
    assert F is not None


FIVE = [("movie", "movie_id"), ("user", "user_id"), ("genres", "genres"), ("release_year", "release_year"),
        ("rating_variety", "rating_variety")]
# Rows with a null genre and a null year (each a category of its own), a repeated row and one-off keys.
FIVE_ROWS = [(1, 10, 5.0, "A|B", 1995, 3), (1, 20, 4.0, "B", None, 3), (1, 30, 1.0, None, 2001, 3),
             (2, 10, 4.0, "A|B", 1995, 2), (2, 20, 2.0, "B", None, 2), (2, 20, 2.0, "B", None, 2),
             (3, 10, 3.0, "A|B", 1995, 1), (3, 30, 3.0, None, 2001, 1), (4, 40, 0.5, "C", 1980, 1)]


def test_plain_model_read_off_the_sweep_equals_a_plain_fit(spark):
    rows = spark.createDataFrame(FIVE_ROWS, "user_id bigint, movie_id bigint, rating double, genres string, "
                                            "release_year int, rating_variety int")
    plain = fx.fit_effects(rows, fx.plain_specs(FIVE), [0.0])
    for last_rule in ("mean_shrunk", "sum"):
        sweep = fx.fit_effects(rows, fx.regularized_specs(FIVE, last_rule=last_rule), fx.lambda_grid(11))
        derived = fx.plain_from_sweep(sweep)
        assert derived.mu == pytest.approx(plain.mu)
        for j in range(len(FIVE)):
            assert effects_of(derived, j) == pytest.approx(effects_of(plain, j))
        got = fx.step_scores(rows, derived).orderBy("step").collect()
        want = fx.step_scores(rows, plain).orderBy("step").collect()
        assert [r["rmse"] for r in got] == pytest.approx([r["rmse"] for r in want])


def test_plain_model_needs_a_sweep_from_zero(spark):
    rows = spark.createDataFrame(FIVE_ROWS, "user_id bigint, movie_id bigint, rating double, genres string, "
                                            "release_year int, rating_variety int")
    sweep = fx.fit_effects(rows, fx.regularized_specs(FIVE), [0.5, 1.0])
    with pytest.raises(ValueError):
        fx.plain_from_sweep(sweep)


def test_a_long_grid_equals_single_fits_and_scores(spark):
    """Nulls, copies, a user and a year without fitted rows, and a rating that is missing among the scored rows."""
    schema = "user_id bigint, movie_id bigint, rating double, genres string, release_year int, rating_variety int"
    rows = spark.createDataFrame(FIVE_ROWS, schema)
    held = spark.createDataFrame([(1, 40, 4.5, "C", 1980, 3), (2, 30, 2.0, None, 2001, 2), (3, 20, 2.5, "B", None, 1), (4, 10, None, "A|B", 1995, 1),
                                  (9, 10, 5.0, "A|B", 1995, 3), (1, 10, 5.0, "A|B", 1999, 3), (1, 99, 5.0, "B", None, 3)], schema)
    grid = fx.lambda_grid(11)
    for fixed in (None, 2.0):
        specs = fx.regularized_specs(FIVE)
        specs[0].fixed_lambda = fixed
        sweep = fx.fit_effects(rows, specs, grid, scored=held)
        together = {r["lambda_idx"]: r for r in fx.sweep_rmse(held, sweep).collect()}
        apart = {r["lambda_idx"]: r for r in fx.sweep_rmse(held.select("*"), sweep).collect()}
        for idx in (0, 4, 10):
            single = fx.fit_effects(rows, specs, [grid[idx]])
            for j in range(len(FIVE)):
                assert effects_of(sweep, j, idx) == pytest.approx(effects_of(single, j))
                assert {r[0]: r["b"][0] for r in fx.effect_at(sweep, j, idx).collect()} == pytest.approx(effects_of(single, j))
            want = fx.sweep_rmse(held, single).first()
            for got in (together[idx], apart[idx]):
                assert got["n_scored"] == want["n_scored"] == 3 and got["lambda"] == grid[idx]
                assert got["rmse"] == pytest.approx(want["rmse"], rel=1e-12)


def test_a_long_grid_sends_no_array_per_row(spark):
    """Neither rows nor users meet an array of the grid in a shuffle."""
    rows = spark.createDataFrame(FIVE_ROWS, "user_id bigint, movie_id bigint, rating double, genres string, release_year int, rating_variety int")
    written = {}

    def noted(name, build):
        written[name] = fx.checkpointed(name, build)
        return written[name]
    fx.fit_effects(rows, fx.regularized_specs(FIVE), fx.lambda_grid(11), noted)
    assert "effect_user" not in written and "s" not in written["cells"].columns and "b" not in written["effect_movie"].columns


def test_an_effect_from_cells_equals_one_from_rows(spark):
    rows = spark.createDataFrame(FIVE_ROWS, "user_id bigint, movie_id bigint, rating double, genres string, release_year int, rating_variety int")
    plain, pair = fx.fit_effects(rows, fx.plain_specs(FIVE), [0.0]), F.struct("genres", "release_year")
    spec = fx.EffectSpec("pair", "pair")
    from_rows = fx.with_effect(rows.withColumn("pair", pair), plain, spec)
    assert effects_of(fx.with_cell_effect(plain, spec, pair), 5) == pytest.approx(effects_of(from_rows, 5))


def test_effects_can_be_fitted_from_cells_alone(spark):
    cells = spark.createDataFrame([("a", 1, 2, [4.0]), ("a", 2, 2, [0.0]), ("b", 1, 1, [3.0])], "genres string, year int, n long, s array<double>")
    specs = [fx.EffectSpec("genres", "genres"), fx.EffectSpec("year", "year")]
    fitted = fx.fit_cells(cells, fx.FittedEffects(0.0, [0.0], specs, row_effects=0))
    assert {r["genres"]: r["effect"] for r in fx.effect_rows(fitted, 0).collect()} == {"a": 1.0, "b": 3.0}
    # what the genres leave: 4 - 2 * 1 and 3 - 3 in year 1, 0 - 2 * 1 in year 2
    assert {r["year"]: r["effect"] for r in fx.effect_rows(fitted, 1).collect()} == {1: pytest.approx(2 / 3), 2: -1.0}


def test_sums_are_added_up_before_they_are_shuffled(spark):
    from marquee.operators.grid_sums import added
    rows = spark.range(1000).selectExpr("0 AS part", "array(id % 2) AS codes", "1L AS n", "array(1.0D, CAST(id AS double)) AS s")
    out = added(rows)
    assert {tuple(r["codes"]): (r["n"], r["s"]) for r in out.collect()} == {(0,): (500, [500.0, 249500.0]), (1,): (500, [500.0, 250000.0])}
    assert "MapInArrow" in out._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_a_single_fit_carries_only_what_an_effect_leaves_to_the_next_join(spark):
    rows = spark.createDataFrame([(1, 7, 1, 0.5), (2, 7, 1, -0.5), (1, 8, 2, 1.0)], "k int, l int, c int, _e0 double")
    table = lambda key: spark.createDataFrame([(1, 1, [0.25]), (2, 1, [0.5]), (7, 2, [0.125]), (8, 1, [0.0])], f"{key} int, n int, b array<double>")
    fitted = fx.FittedEffects(0.0, [0.0], [fx.EffectSpec("k", "k"), fx.EffectSpec("l", "l")], [table("k"), table("l")])
    sums = fx._grouped_sums(rows, ["c"], F.col("_e0"), fitted)
    assert {r["c"]: (r["n"], r["s"]) for r in sums.collect()} == {1: (2, [-1.0]), 2: (1, [0.75])}
    node = sums._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    assert node.left().output().size() == 3  # both keys and the residual
