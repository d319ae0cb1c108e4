"""Rating-model jobs: effect tables, fit curves, shrinkage sweeps and final validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import effects as fx
from marquee.plans.model_run import RMSE_TARGET, RatingModelRun
from marquee.plans.sql_common import with_prepared

STEP_METHODS = ["mean", "+movie", "+user", "+genres", "+release_year", "+rating_variety"]


def _run(spark: SparkSession, tables_dir: str) -> RatingModelRun:
    return RatingModelRun.from_tables(spark, tables_dir)


# -- plain effects fitted on all prepared rows --------------------------------
def movie_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.effect_rows(_run(spark, tables_dir).plain_full, 0)


def user_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.effect_rows(_run(spark, tables_dir).plain_full, 1)


def genre_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.effect_rows(_run(spark, tables_dir).plain_full, 2)


def release_year_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.effect_rows(_run(spark, tables_dir).plain_full, 3)


def variety_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.effect_rows(_run(spark, tables_dir).plain_full, 4)


# The plain fit stated row by row: each effect is the mean of the residual the
# earlier ones leave; null keys match null keys.
PLAIN_FIT_CTE = """
, mu AS (SELECT AVG(rating) AS mu FROM prepared),
e1 AS (SELECT p.*, rating - mu AS r0 FROM prepared p, mu),
bm AS (SELECT movie_id, COUNT(*) AS n, AVG(r0) AS effect FROM e1 GROUP BY movie_id),
e2 AS (SELECT e1.*, r0 - bm.effect AS r1 FROM e1 JOIN bm USING (movie_id)),
bu AS (SELECT user_id, COUNT(*) AS n, AVG(r1) AS effect FROM e2 GROUP BY user_id),
e3 AS (SELECT e2.*, r1 - bu.effect AS r2 FROM e2 JOIN bu USING (user_id)),
bg AS (SELECT genres, COUNT(*) AS n, AVG(r2) AS effect FROM e3 GROUP BY genres),
e4 AS (SELECT e3.*, r2 - bg.effect AS r3 FROM e3 JOIN bg ON e3.genres IS NOT DISTINCT FROM bg.genres),
by_ AS (SELECT release_year, COUNT(*) AS n, AVG(r3) AS effect FROM e4 GROUP BY release_year),
e5 AS (SELECT e4.*, r3 - by_.effect AS r4 FROM e4 JOIN by_ ON e4.release_year IS NOT DISTINCT FROM by_.release_year),
bv AS (SELECT rating_variety, COUNT(*) AS n, AVG(r4) AS effect FROM e5 GROUP BY rating_variety),
e6 AS (SELECT e5.*, r4 - bv.effect AS r5 FROM e5 JOIN bv USING (rating_variety))"""

MOVIE_EFFECT_SQL = with_prepared(PLAIN_FIT_CTE + "\nSELECT movie_id, n, effect FROM bm")
USER_EFFECT_SQL = with_prepared(PLAIN_FIT_CTE + "\nSELECT user_id, n, effect FROM bu")
GENRE_EFFECT_SQL = with_prepared(PLAIN_FIT_CTE + "\nSELECT genres, n, effect FROM bg")
RELEASE_YEAR_EFFECT_SQL = with_prepared(PLAIN_FIT_CTE + "\nSELECT release_year, n, effect FROM by_")
VARIETY_EFFECT_SQL = with_prepared(PLAIN_FIT_CTE + "\nSELECT rating_variety, n, effect FROM bv")


def training_fit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE of the plain model over all prepared rows as each effect is added."""
    run = _run(spark, tables_dir)
    return fx.step_scores(run.prepared, run.plain_full, methods=STEP_METHODS).select(
        F.col("step").cast("int"), "method", "rmse")


TRAINING_FIT_CURVE_SQL = with_prepared(PLAIN_FIT_CTE + """
SELECT 1 AS step, 'mean' AS method, sqrt(AVG(r0 * r0)) AS rmse FROM e6
UNION ALL SELECT 2, '+movie', sqrt(AVG(r1 * r1)) FROM e6
UNION ALL SELECT 3, '+user', sqrt(AVG(r2 * r2)) FROM e6
UNION ALL SELECT 4, '+genres', sqrt(AVG(r3 * r3)) FROM e6
UNION ALL SELECT 5, '+release_year', sqrt(AVG(r4 * r4)) FROM e6
UNION ALL SELECT 6, '+rating_variety', sqrt(AVG(r5 * r5)) FROM e6""")


def genre_year_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual of the plain five-effect model per (genres, release_year) pair."""
    cells = _run(spark, tables_dir).plain_full.residual_cells
    per = cells.groupBy("genres", "release_year").agg(F.sum("n").alias("n"), F.sum(F.get("s", 0)).alias("_s"))
    return per.select("genres", "release_year", "n", (F.col("_s") / F.col("n")).alias("effect"))


GENRE_YEAR_EFFECT_SQL = with_prepared(PLAIN_FIT_CTE + """
SELECT genres, release_year, COUNT(*) AS n, AVG(r5) AS effect FROM e6 GROUP BY genres, release_year""")


def regularized_effects(spark: SparkSession, tables_dir: str, lam: float = 1.0) -> DataFrame:
    """The five shrunken effects at one lambda on all prepared rows, in long form."""
    run = _run(spark, tables_dir)
    fitted = fx.fit_effects(run.prepared, fx.regularized_specs(), [lam], run._stage(f"regularized_{lam!r}"))
    parts = [fitted.tables[j].select(F.lit(spec.name).alias("effect"), F.col(spec.key).cast("string").alias("key"),
                                     "n", F.get("b", 0).alias("value"))
             for j, spec in enumerate(fitted.specs)]
    mu_row = run.prepared.agg(F.lit("mu").alias("effect"), F.lit(None).cast("string").alias("key"),
                              F.count(F.lit(1)).alias("n"), F.lit(fitted.mu).alias("value"))
    out = mu_row
    for p in parts:
        out = out.unionByName(p)
    return out


REGULARIZED_CTE = """
, mu AS (SELECT AVG(rating) AS mu FROM prepared),
e1 AS (SELECT p.*, rating - mu AS r0 FROM prepared p, mu),
bm AS (SELECT movie_id, COUNT(*) AS n, SUM(r0) / (COUNT(*) + 1.0) AS effect FROM e1 GROUP BY movie_id),
e2 AS (SELECT e1.*, r0 - bm.effect AS r1 FROM e1 JOIN bm USING (movie_id)),
bu AS (SELECT user_id, COUNT(*) AS n, SUM(r1) / (COUNT(*) + 1.0) AS effect FROM e2 GROUP BY user_id),
e3 AS (SELECT e2.*, r1 - bu.effect AS r2 FROM e2 JOIN bu USING (user_id)),
bg AS (SELECT genres, COUNT(*) AS n, SUM(r2) / (COUNT(*) + 1.0) AS effect FROM e3 GROUP BY genres),
e4 AS (SELECT e3.*, r2 - bg.effect AS r3 FROM e3 JOIN bg ON e3.genres IS NOT DISTINCT FROM bg.genres),
by_ AS (SELECT release_year, COUNT(*) AS n, SUM(r3) / (COUNT(*) + 1.0) AS effect FROM e4 GROUP BY release_year),
e5 AS (SELECT e4.*, r3 - by_.effect AS r4 FROM e4 JOIN by_ ON e4.release_year IS NOT DISTINCT FROM by_.release_year),
bv AS (SELECT rating_variety, COUNT(*) AS n, AVG(r4) / (COUNT(*) + 1.0) AS effect FROM e5 GROUP BY rating_variety)"""

REGULARIZED_EFFECTS_SQL = with_prepared(REGULARIZED_CTE + """
SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key, (SELECT COUNT(*) FROM prepared) AS n, mu AS value FROM mu
UNION ALL SELECT 'movie', CAST(movie_id AS VARCHAR), n, effect FROM bm
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, effect FROM bu
UNION ALL SELECT 'genres', genres, n, effect FROM bg
UNION ALL SELECT 'release_year', CAST(release_year AS VARCHAR), n, effect FROM by_
UNION ALL SELECT 'rating_variety', CAST(rating_variety AS VARCHAR), n, effect FROM bv""")


# -- jobs on the nested train / test / validation split -------------------------
def mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    mu = run.train_mu
    e = F.col("rating") - F.lit(mu)
    return run.test.agg(F.lit(mu).alias("mu"), F.count(F.lit(1)).alias("n_test"),
                        F.sqrt(F.avg(e * e)).alias("rmse"))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the mean, each cumulative plain effect, and the best regularized fit."""
    run = _run(spark, tables_dir)
    plain = fx.step_scores(run.test, run.plain_train, methods=STEP_METHODS).select(
        F.col("step").cast("int"), "method", "rmse")
    best = run.best().select(F.lit(7).alias("step"), F.lit("regularized").alias("method"), "rmse")
    return plain.unionByName(best)


def lambda_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the regularized fit at lambda 0, 0.1, ..., 10 (fifth effect: mean over n + lambda)."""
    return _run(spark, tables_dir).curve("mean_shrunk")


def lambda_sweep_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweep with every effect a shrunken residual sum."""
    return _run(spark, tables_dir).curve("sum")


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).best()


def tuning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sweep beside the plain five-effect test RMSE, with the best point marked."""
    run = _run(spark, tables_dir)
    baseline = fx.step_scores(run.test, run.plain_train).filter(F.col("step") == 6).first()["rmse"]
    best_idx = run.best().first()["lambda_idx"]
    return run.curve().select("lambda_idx", "lambda", "rmse", F.lit(baseline).alias("baseline_rmse"),
                              (F.col("lambda_idx") == F.lit(best_idx)).alias("is_best"))


def final_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).final_validation()


def meets_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each compared model and the validation score against the fixed RMSE target."""
    run = _run(spark, tables_dir)
    rows = model_comparison(spark, tables_dir).select("method", "rmse").unionByName(
        run.final_validation().select(F.lit("validation").alias("method"), "rmse"))
    return rows.withColumn("passed", F.col("rmse") < F.lit(RMSE_TARGET))


def prediction_range_audit(spark: SparkSession, tables_dir: str, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Validation predictions outside the possible rating range."""
    preds = _run(spark, tables_dir).validation_predictions
    p = F.col("prediction")
    outside = (p < F.lit(lo)) | (p > F.lit(hi))
    return preds.agg(
        F.min(p).alias("min_prediction"), F.max(p).alias("max_prediction"),
        F.count_if(outside).alias("n_outside"), F.count(F.lit(1)).alias("n_total"),
    ).withColumn("pct_outside", F.bround(F.lit(100.0) * F.col("n_outside") / F.col("n_total"), 3))


def residual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias and spread of validation errors (truth minus prediction)."""
    preds = _run(spark, tables_dir).validation_predictions
    return preds.agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"),
                     F.stddev_samp("error").alias("sd_error"))


def rating_model_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw drops to a tuned, validated model: ingest, merge, prepare, split, sweep, refit, score.

    Every stage is written (quarantined lines, merged catalogue, prepared rows,
    the three splits, the tuning curve, fitted effects, validation
    predictions), so a rerun after a stop reuses what was already written.
    """
    from marquee.plans.ingest import parsed_rating_lines
    from marquee.plans.model_run import end_to_end_run

    run = end_to_end_run(spark, tables_dir)
    run.nested  # the three splits are written before anything is fitted on them
    n_rejected = parsed_rating_lines(spark, tables_dir).filter(F.col("status") == "rejected").count()
    n_prepared = run.prepared.count()
    preds = run.validation_predictions
    p = F.col("prediction")
    return preds.agg(
        F.lit(n_prepared).cast("bigint").alias("n_prepared"),
        F.lit(n_rejected).cast("bigint").alias("n_rejected_lines"),
        F.lit(run.best_lambda).alias("best_lambda"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("validation_rmse"),
        F.count_if((p < 0.5) | (p > 5.0)).alias("n_out_of_range"),
    ).withColumn("passed", F.col("validation_rmse") < F.lit(RMSE_TARGET)).select(
        "n_prepared", "n_rejected_lines", "best_lambda", "validation_rmse", "passed", "n_out_of_range")


# -- extensions of the model -----------------------------------------------------
WEEK_SECONDS = 7 * 86400


def time_effect_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain model with a sixth effect per rating week, scored on test step by step.

    The week is the whole number of weeks since the Unix epoch of the rating
    time.  It is fitted last, from the residual of the five effects, in a
    pass of its own.  A test rating in a week absent from train has no prediction at the last step and is
    counted in n_missing.
    """
    run = _run(spark, tables_dir)
    week = F.floor(F.col("ts") / WEEK_SECONDS)
    fitted = fx.with_effect(run.train.withColumn("rating_week", week), run.plain_train_alone,
                            fx.EffectSpec("rating_week", "rating_week"), run._stage("time_effect"))
    scores = fx.step_scores(run.test.withColumn("rating_week", week), fitted,
                            methods=STEP_METHODS + ["+rating_week"])
    return scores.select(F.col("step").cast("int"), "method", "n_scored", "n_missing", "rmse")


def genre_year_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a genre-by-release-year effect lowers the error on held-out rows.

    The effect is the mean training residual of the plain five-effect model
    per (genres, release_year) pair.  Both errors are over the same rows; a
    row whose pair is absent from train keeps the five-effect prediction and
    is counted in ``n_unseen_pairs``.
    """
    run = _run(spark, tables_dir)
    pair = F.struct("genres", "release_year")
    fitted = fx.with_cell_effect(run.plain_train_alone, fx.EffectSpec("genre_year", "genre_year"), pair, run._stage("genre_year"))
    held_out = run.test.withColumn("split", F.lit("test")).unionByName(run.validation.withColumn("split", F.lit("validation")))
    last = len(fitted.tables) - 1
    # a genre combination or year that only the held-out rows have adds nothing
    plain = F.lit(fitted.mu)
    for j in range(last):
        plain = plain + F.coalesce(F.col(f"_b{j}")[0], F.lit(0.0))
    extra = F.col(f"_b{last}")[0]
    scored = fx.attach_effects(held_out.withColumn("genre_year", pair), fitted).select(
        "split", (F.col("rating") - plain).alias("e"), extra.alias("extra"))
    better = F.col("e") - F.coalesce("extra", F.lit(0.0))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("extra").isNull()).alias("n_unseen_pairs"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse_without"), F.sqrt(F.avg(better * better)).alias("rmse_with"))


def per_effect_lambda_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shrinkage value per effect, tuned one effect at a time on test.

    Starting from the best shared lambda, each effect in fitting order is
    swept over the 101-value grid while the others keep their current
    values; the effect keeps its best value (lowest test RMSE, smallest
    index on a tie) before the next one is swept.  One row per effect with
    its chosen lambda and the test RMSE after tuning it.  ``validation_rmse``,
    the same in every row, is the error on validation of the model with all
    chosen values, refitted on train and test together.

    The effects before the swept one no longer change, so they are fitted at
    one value and taken off the ratings first; only what follows is fitted
    for the whole grid.
    """
    from marquee.plans.model_run import SWEEP_SIZE
    run = _run(spark, tables_dir)
    grid = fx.lambda_grid(SWEEP_SIZE)
    chosen = [run.best_lambda] * len(fx.DEFAULT_EFFECTS)

    def specs(swept: int | None = None) -> list[fx.EffectSpec]:
        out = fx.regularized_specs()
        for i, spec in enumerate(out):
            spec.fixed_lambda = None if i == swept else chosen[i]
        return out

    left = fx.FittedEffects(run.train_mu, [0.0], [])
    rows = None
    for j, (name, _key) in enumerate(fx.DEFAULT_EFFECTS):
        stage = run._stage(f"per_effect/{j}-" + "_".join(f"{x:.1f}" for x in chosen))
        train, test = (fx.predict(df, left).withColumn("rating", F.col("rating") - F.col("prediction"))
                       for df in (run.train, run.test))
        fitted = fx.fit_effects(train, specs(j)[j:], grid, stage, row_effects=max(0, fx.DEFAULT_ROW_EFFECTS - j), mu=0.0,
                                scored=test)
        curve = stage("curve", lambda: fx.sweep_rmse(test, fitted))
        best = curve.filter(F.col("rmse").isNotNull()).orderBy("rmse", "lambda_idx").limit(1)
        found = best.first()
        chosen[j] = found["lambda"]
        settled = stage("settled", lambda: fx.effect_at(fitted, 0, found["lambda_idx"]))
        left = fx.FittedEffects(left.mu, [0.0], [*left.specs, specs()[j]], [*left.tables, settled])
        row = best.select(F.lit(j + 1).alias("step"), F.lit(name).alias("effect"), "lambda_idx", "lambda", "rmse")
        rows = row if rows is None else rows.unionByName(row)

    tag = "per_effect/final-" + "_".join(f"{x:.1f}" for x in chosen)
    error = F.col("rating") - F.col("prediction")
    rmse = run.store.value(f"{tag}/validation_rmse", lambda: fx.predict(
        run.validation, fx.fit_effects(run.development, specs(), [0.0], run._stage(tag))).agg(F.sqrt(F.avg(error * error))).first()[0])
    return rows.withColumn("validation_rmse", F.lit(rmse).cast("double"))
