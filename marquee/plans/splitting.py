"""Hold-out jobs: stratified hold-out, cold-start repair, nested train/test/validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.split import quartile_breaks, repair_cold_start, stratum_of
from marquee.plans.model_run import RatingModelRun


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared rows with ``held`` set on exactly ceil(n/10) rows per rating stratum."""
    return RatingModelRun.from_tables(spark, tables_dir).outer_flagged


def cold_start_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stratified hold-out with unseen-user or unseen-movie rows moved back: train/test."""
    return repair_cold_start(RatingModelRun.from_tables(spark, tables_dir).outer_flagged)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development and validation sets of the prepared rows, written by split."""
    return RatingModelRun.from_tables(spark, tables_dir).holdout


def nested_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, test and validation: a second hold-out and repair inside development."""
    return RatingModelRun.from_tables(spark, tables_dir).nested


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users and movies per split and first-round rating stratum."""
    run = RatingModelRun.from_tables(spark, tables_dir)
    rows = run.labelled.withColumn("stratum", stratum_of(F.col("rating"), run.outer_breaks))
    part = ["split", "stratum"]
    # apart, so that no row is sent once per count
    users = rows.groupBy(*part, "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*part).agg(
        F.sum("n").alias("n_rows"), F.count("user_id").alias("n_users"))
    movies = rows.groupBy(*part, "movie_id").agg(F.count(F.lit(1))).groupBy(*part).agg(F.count("movie_id").alias("n_movies"))
    return users.join(movies, part)


__all__ = ["stratified_split", "cold_start_repair", "holdout_split", "nested_holdout", "split_summary",
           "quartile_breaks"]
