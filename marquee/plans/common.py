"""Shared inputs of the jobs: typed tables and the prepared rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.prepare import prepare_ratings
from marquee.session import StageStore
from marquee.sources.tables import read_table, table_path


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def prepared(spark: SparkSession, tables_dir: str, movie_columns: bool = True) -> DataFrame:
    """The prepared rows as a lazy plan over ``ratings`` and ``movies``.

    Single-pass jobs use this form so that Catalyst prunes the columns they
    do not read and pushes their filters into the scans.  Jobs that use no
    title, genre or release year leave out ``movie_columns`` and their join.
    """
    if not movie_columns:
        return prepare_ratings(read_table(spark, tables_dir, "ratings"), None)
    ratings, movies = tables(spark, tables_dir, "ratings", "movies")
    return prepare_ratings(ratings, movies)


def prepared_store(spark: SparkSession, tables_dir: str, job: str, params: dict | None = None,
                   extra_inputs: tuple[str, ...] = ()) -> StageStore:
    inputs = [table_path(tables_dir, "ratings"), table_path(tables_dir, "movies"),
              *[table_path(tables_dir, n) for n in extra_inputs]]
    return StageStore(spark, job, inputs, params)


def written_prepared(spark: SparkSession, store: StageStore, tables_dir: str) -> DataFrame:
    """The prepared rows written once as a stage, for multi-pass jobs."""
    return store.parquet("prepared", lambda: prepared(spark, tables_dir))
