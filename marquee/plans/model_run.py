"""One run of the rating-model job: prepared rows, splits, fits, sweep, final score.

Every stage is written under the run's stage store the first time it is
needed and read back afterwards, so jobs that share stages (all the split
and model reports of one history) compute them once, and a run that stops
resumes from what it already wrote.  Validation rows are split off first
and are never read by the inner split, the fits or the sweep.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import is_valid_rating
from marquee.operators import effects as fx
from marquee.operators.prepare import with_movies, with_release_year, with_variety
from marquee.operators.split import is_held, last_held, quartile_breaks, repaired_rows
from marquee.session import StageStore
from marquee.sources.tables import read_table, table_path

OUTER_SALT = "outer:1"      # salt of the development/validation hold-out
INNER_SALT = "inner:1"      # salt of the train/test hold-out inside development
HOLDOUT_FRACTION = (1, 10)  # a tenth of each stratum is held out
RMSE_TARGET = 0.86490       # the RMSE a model must beat on validation
SWEEP_SIZE = 101            # shrinkage values 0.0, 0.1, ..., 10.0
# Columns that determine a prepared row (the others follow from movie and user).
ROW_KEY = ["user_id", "movie_id", "rating", "ts"]
BUCKET_ROWS = 500_000       # ratings of a bucket, about
COPY = "copy"               # tells identical rows apart in both hold-outs


def _kept(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("held")).drop("held")


def _part(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(F.col("split") == split).drop("split")


class RatingModelRun:
    """Lazily built, written stages of one model run over one rating history."""

    def __init__(self, spark: SparkSession, store: StageStore, read: Callable[[], tuple[DataFrame, DataFrame]]):
        self.spark = spark
        self.store = store
        self._read = read  # the rating history and the catalogue
        self._sweeps: dict[str, fx.FittedEffects] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "RatingModelRun":
        store = StageStore(spark, "rating-model",
                           [table_path(tables_dir, "ratings"), table_path(tables_dir, "movies")],
                           {"outer": OUTER_SALT, "inner": INNER_SALT, "fraction": HOLDOUT_FRACTION})
        return cls(spark, store, lambda: (read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies")))

    def _stage(self, prefix: str) -> fx.Materialize:
        return lambda name, build: self.store.parquet(f"{prefix}/{name}", build)

    # -- rows and splits -------------------------------------------------
    # The stages hold the ratings bucketed by user, and the catalogue apart.  The sets made of them stay bucketed, so
    # that fits group them by user without moving them.
    @cached_property
    def _buckets(self) -> int:
        """Buckets of about ``BUCKET_ROWS`` ratings, which one task can sort in memory."""
        return self.store.value("buckets", lambda: max(
            self.spark.sparkContext.defaultParallelism, self._read()[0].count() // BUCKET_ROWS + 1))

    @cached_property
    def _catalogue(self) -> DataFrame:
        return self.store.parquet("catalogue", lambda: with_release_year(self._read()[1].select("movie_id", "title", "genres")))

    def _with_movies(self, rows: DataFrame, *keep: str) -> DataFrame:
        return with_movies(rows, self._catalogue, keep)

    @cached_property
    def _numbered(self) -> DataFrame:
        """The valid ratings with their user's variety and the number of each copy, which both hold-outs draw by."""
        def build():
            valid = self._read()[0].filter(is_valid_rating("rating")).select(*ROW_KEY)
            return with_variety(valid, COPY, self._buckets)
        return self.store.clustered("prepared", "user_id", self._buckets, build)

    @cached_property
    def prepared(self) -> DataFrame:
        return self._with_movies(self._numbered)

    @cached_property
    def outer_breaks(self) -> list[float]:
        return self.store.value("outer_breaks", lambda: quartile_breaks(self._numbered))

    def _flagged(self, rows: DataFrame, round_: str, salt: str, breaks: list[float]) -> DataFrame:
        """``rows`` with the ``held`` flag of one round, a comparison with the written last held rows."""
        order = [*ROW_KEY, COPY]
        last = self.store.value(f"{round_}_last_held", lambda: last_held(rows, salt, HOLDOUT_FRACTION, "rating", breaks, order))
        return rows.withColumn("held", is_held(last, salt, "rating", breaks, order))

    @cached_property
    def _outer_flagged(self) -> DataFrame:
        return self._flagged(self._numbered, "outer", OUTER_SALT, self.outer_breaks)

    @cached_property
    def outer_flagged(self) -> DataFrame:
        """The prepared rows with the first round's ``held`` flag."""
        return self._with_movies(self._outer_flagged, "held")

    # Only the held tenth of a round is written: it needs the repair's joins.  The kept rows are read off the
    # written rows before them by the flag.
    def _repaired(self, round_: str, flagged: DataFrame, labels: tuple[str, str]) -> DataFrame:
        return self.store.clustered(f"{round_}_held", "user_id", self._buckets, lambda: repaired_rows(
            flagged, labels=labels).repartition(self._buckets, "user_id"))

    @cached_property
    def _outer_held(self) -> DataFrame:
        return self._repaired("outer", self._outer_flagged, ("development", "validation"))

    @cached_property
    def _development(self) -> DataFrame:
        return _kept(self._outer_flagged).unionByName(_part(self._outer_held, "development"))

    @cached_property
    def development(self) -> DataFrame:
        return self._with_movies(self._development)

    @cached_property
    def validation(self) -> DataFrame:
        return self._with_movies(_part(self._outer_held, "validation"))

    @cached_property
    def inner_breaks(self) -> list[float]:
        return self.store.value("inner_breaks", lambda: quartile_breaks(self._development))

    @cached_property
    def _inner_flagged(self) -> DataFrame:
        return self._flagged(self._development, "inner", INNER_SALT, self.inner_breaks)

    @cached_property
    def _inner_held(self) -> DataFrame:
        return self._repaired("inner", self._inner_flagged, ("train", "test"))

    @cached_property
    def _train(self) -> DataFrame:
        return _kept(self._inner_flagged).unionByName(_part(self._inner_held, "train"))

    @cached_property
    def train(self) -> DataFrame:
        return self._with_movies(self._train)

    @cached_property
    def test(self) -> DataFrame:
        return self._with_movies(_part(self._inner_held, "test"))

    @cached_property
    def labelled(self) -> DataFrame:
        """The valid ratings, without their movies' columns, with their ``split``: train, test or validation."""
        return reduce(DataFrame.unionByName, [rows.withColumn("split", F.lit(name)) for name, rows in (
            ("train", self._train), ("test", _part(self._inner_held, "test")),
            ("validation", _part(self._outer_held, "validation")))]).drop(COPY)

    # -- written sets ------------------------------------------------------
    def _written(self, name: str, **splits: DataFrame) -> DataFrame:
        return self.store.parquet(name, lambda: reduce(DataFrame.unionByName, [
            rows.withColumn("split", F.lit(split)) for split, rows in splits.items()]), partition_by=["split"])

    @cached_property
    def holdout(self) -> DataFrame:
        """Development and validation, written by split."""
        return self._written("holdout", development=self.development, validation=self.validation)

    @cached_property
    def train_test(self) -> DataFrame:
        """Train and test, written by split after the written development set."""
        self.holdout
        return self._written("train_test", train=self.train, test=self.test)

    @cached_property
    def nested(self) -> DataFrame:
        """Train, test and validation, each written."""
        return self.train_test.unionByName(self.holdout.filter(F.col("split") == "validation"))

    # -- fits --------------------------------------------------------------
    @cached_property
    def plain_full(self) -> fx.FittedEffects:
        """The plain five-effect model on all prepared rows."""
        return fx.fit_effects(self.prepared, fx.plain_specs(), [0.0], self._stage("plain_full"))

    @cached_property
    def train_mu(self) -> float:
        """The mean training rating."""
        return self.store.value("train_mu", lambda: self._train.agg(F.avg("rating")).first()[0])

    @cached_property
    def plain_train(self) -> fx.FittedEffects:
        """The plain five-effect model on the training rows, read off the sweep at lambda 0.

        The reports that compare the plain model with the tuned one need the
        sweep anyway, so this costs no extra pass over the rows.
        """
        return fx.plain_from_sweep(self.sweep())

    @cached_property
    def plain_train_alone(self) -> fx.FittedEffects:
        """The same model fitted by itself, for jobs that need no sweep."""
        return fx.fit_effects(self.train, fx.plain_specs(), [0.0], self._stage("plain_train"))

    def sweep(self, last_rule: str = "mean_shrunk") -> fx.FittedEffects:
        if last_rule not in self._sweeps:
            self._sweeps[last_rule] = fx.fit_effects(
                self.train, fx.regularized_specs(last_rule=last_rule), fx.lambda_grid(SWEEP_SIZE),
                self._stage(f"sweep_{last_rule}"), scored=self.test)
        return self._sweeps[last_rule]

    def curve(self, last_rule: str = "mean_shrunk") -> DataFrame:
        """Test RMSE at each shrinkage value: (lambda_idx, lambda, rmse), written."""
        return self.store.parquet(f"curve_{last_rule}", lambda: fx.sweep_rmse(self.test, self.sweep(last_rule))
                                  .select("lambda_idx", "lambda", "rmse"))

    def best(self, last_rule: str = "mean_shrunk") -> DataFrame:
        """The lowest non-null test RMSE of the curve; the smallest index wins a tie."""
        curve = self.curve(last_rule)
        return curve.filter(F.col("rmse").isNotNull()).orderBy("rmse", "lambda_idx").limit(1)

    @cached_property
    def best_lambda(self) -> float:
        return self.store.value("best_lambda", lambda: self.best().first()["lambda"])

    @cached_property
    def final(self) -> fx.FittedEffects:
        """The regularized model refitted on all development rows at the chosen lambda."""
        return fx.fit_effects(self.development, fx.regularized_specs(), [self.best_lambda], self._stage("final"))

    @cached_property
    def validation_predictions(self) -> DataFrame:
        """Validation rows with their unclamped prediction and error, written."""
        return self.store.parquet("validation_predictions", lambda: fx.predict(self.validation, self.final)
                                  .withColumn("error", F.col("rating") - F.col("prediction")))

    # -- reports -------------------------------------------------------------
    def final_validation(self) -> DataFrame:
        preds = self.validation_predictions
        return preds.agg(
            F.lit(self.best_lambda).alias("lambda"),
            F.count(F.lit(1)).alias("n_validation"),
            # null if any row has no prediction, rather than the error of the others
            F.when(F.count("error") == F.count(F.lit(1)), F.sqrt(F.avg(F.col("error") * F.col("error")))).alias("rmse"),
        ).withColumn("passed", F.col("rmse") < F.lit(RMSE_TARGET))


def end_to_end_run(spark: SparkSession, tables_dir: str) -> RatingModelRun:
    """A model run over the history plus the accepted raw rating lines, on the merged catalogue."""
    from marquee.plans.ingest import merged_catalogue, parsed_rating_lines

    inputs = [table_path(tables_dir, t) for t in ("ratings", "movies", "rating_lines", "movie_lines")]
    store = StageStore(spark, "rating-model-end-to-end", inputs,
                       {"outer": OUTER_SALT, "inner": INNER_SALT, "fraction": HOLDOUT_FRACTION})

    def build():
        cols = ["user_id", "movie_id", "rating", "ts"]
        lines = parsed_rating_lines(spark, tables_dir).filter(F.col("status") == "accepted").select(*cols)
        history = read_table(spark, tables_dir, "ratings").select(*cols)
        return history.unionByName(lines), merged_catalogue(spark, tables_dir)

    return RatingModelRun(spark, store, build)
