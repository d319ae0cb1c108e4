"""Laws of the split-based model jobs and the raw-line parser."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import modelling
from tests.conftest import DATA_ROOT

SF = os.path.join(DATA_ROOT, "sf0.01")


def test_comparison_sweep_and_validation_laws(spark):
    comparison = {r["step"]: r["rmse"] for r in modelling.model_comparison(spark, SF).collect()}
    assert sorted(comparison) == list(range(1, 8))
    assert comparison[1] == pytest.approx(modelling.mean_baseline(spark, SF).first()["rmse"])
    curve = modelling.lambda_sweep(spark, SF).collect()
    assert sorted(r["lambda_idx"] for r in curve) == list(range(101))
    assert all(r["lambda"] == r["lambda_idx"] / 10 for r in curve)
    best = modelling.best_lambda(spark, SF).first()
    assert best["rmse"] == min(r["rmse"] for r in curve) == comparison[7]
    tuning = modelling.tuning_curve(spark, SF).collect()
    assert sum(r["is_best"] for r in tuning) == 1
    assert tuning[0]["baseline_rmse"] == pytest.approx(comparison[6])
    final = modelling.final_validation(spark, SF).first()
    assert final["lambda"] == best["lambda"] and final["passed"] == (final["rmse"] < 0.8649)
    residual = modelling.residual_summary(spark, SF).first()
    assert residual["n"] == final["n_validation"] and abs(residual["mean_error"]) < 0.05
    audit = modelling.prediction_range_audit(spark, SF).first()
    assert audit["n_total"] == final["n_validation"]
    targets = {r["method"]: r["passed"] for r in modelling.meets_target(spark, SF).collect()}
    assert len(targets) == 8 and "validation" in targets


def test_lambda_zero_reproduces_plain_fit_only_with_documented_rule(spark):
    documented = {r["lambda_idx"]: r["rmse"] for r in modelling.lambda_sweep_documented(spark, SF).collect()}
    mean_shrunk = {r["lambda_idx"]: r["rmse"] for r in modelling.lambda_sweep(spark, SF).collect()}
    plain = {r["step"]: r["rmse"] for r in modelling.model_comparison(spark, SF).collect()}[6]
    assert documented[0] == pytest.approx(plain, rel=1e-9)
    assert mean_shrunk[0] != pytest.approx(plain, rel=1e-9)


def test_time_effect_extends_plain_steps(spark):
    comparison = {r["step"]: r["rmse"] for r in modelling.model_comparison(spark, SF).collect()}
    steps = {r["step"]: r for r in modelling.time_effect_model(spark, SF).collect()}
    assert sorted(steps) == list(range(1, 8))
    for s in range(1, 7):
        assert steps[s]["rmse"] == pytest.approx(comparison[s], rel=1e-9)
        assert steps[s]["n_missing"] == 0


def test_genre_year_effect_scored_on_held_out_rows(spark):
    comparison = {r["step"]: r["rmse"] for r in modelling.model_comparison(spark, SF).collect()}
    rows = {r["split"]: r for r in modelling.genre_year_evaluation(spark, SF).collect()}
    assert set(rows) == {"test", "validation"}
    assert rows["test"]["rmse_without"] == pytest.approx(comparison[6], rel=1e-9)
    assert all(0 <= r["n_unseen_pairs"] < r["n"] and r["rmse_with"] != r["rmse_without"] for r in rows.values())


def test_per_effect_tuning_never_worse(spark):
    shared = modelling.best_lambda(spark, SF).first()["rmse"]
    rows = sorted(modelling.per_effect_lambda_tuning(spark, SF).collect(), key=lambda r: r["step"])
    assert [r["effect"] for r in rows] == ["movie", "user", "genres", "release_year", "rating_variety"]
    values = [r["rmse"] for r in rows]
    assert values[0] <= shared + 1e-12
    assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_a_stopped_run_resumes_from_its_written_stages(spark, tmp_path, monkeypatch):
    from marquee.session import StageStore
    from marquee.plans.model_run import RatingModelRun
    read = lambda: tuple(spark.read.parquet(os.path.join(SF, f"{t}.parquet")) for t in ("ratings", "movies"))
    started = lambda: RatingModelRun(spark, StageStore(spark, "resumed", root=str(tmp_path)), read)

    # the first run stops while its train/test rows are being written
    first, original = started(), StageStore.parquet
    boom = F.when(F.pmod("user_id", F.lit(3)) == 0, F.raise_error(F.lit("stopped"))).otherwise(F.lit(1))

    def stops(self, name, build, partition_by=None):
        return original(self, name, (lambda: build().withColumn("stop", boom)) if name == "train_test" else build, partition_by)
    with monkeypatch.context() as patch:
        patch.setattr(StageStore, "parquet", stops)
        with pytest.raises(Exception, match="stopped"):
            first.train_test
    assert first.store.has("holdout") and not first.store.has("train_test")

    second, written = started(), []

    def noted(self, name, build, partition_by=None):
        return original(self, name, lambda: written.append(name) or build(), partition_by)
    monkeypatch.setattr(StageStore, "parquet", noted)
    resumed = second.train_test
    assert written == ["train_test"]
    whole = RatingModelRun.from_tables(spark, SF).train_test
    rows = lambda df: sorted(map(str, df.select(sorted(whole.columns)).collect()))
    assert rows(resumed) == rows(whole)
