"""Removal of repeated passages by windows of three consecutive lines.

A window that occurs anywhere earlier in the corpus marks its three lines; overlapping marks merge,
and marked lines go.  Built-in Spark functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table

WINDOW = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, removed): line numbers from 0 that later occurrences of a window cover.

    ``docs`` has ``doc_id``, ``text_hash`` and ``lines``.  The first occurrence is the one with the
    least id, hash and line; where a text repeats itself, the first occurrence's own lines stay.
    """
    lines = F.col("lines")
    windows = F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - (WINDOW - 1), F.lit(0))), lambda line, i: F.struct(
        F.xxhash64(line, *(F.get(lines, i + k) for k in range(1, WINDOW))).alias("h"),
        F.hash(line, *(F.get(lines, i + k) for k in range(1, WINDOW))).alias("g"),
        i.alias("at")))
    # windows of blank lines are layout, not text
    found = (docs.select("doc_id", "text_hash", F.explode_outer(windows).alias("w"))
             .select("doc_id", "text_hash", "w.h", "w.g", "w.at").where(F.col("h") != F.xxhash64(*[F.lit("")] * WINDOW)))
    place = F.struct(F.col("doc_id"), F.col("text_hash"), F.col("at"))
    repeated = (found.groupBy("h", "g").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
                .select("h", "g", "first"))
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    start = F.when(own, F.greatest(F.col("at"), F.col("first.at") + WINDOW)).otherwise(F.col("at"))
    return (found.join(repeated, ["h", "g"]).where(~(own & (F.col("at") == F.col("first.at"))))
            .select("doc_id", "text_hash", F.explode(F.sequence(start, F.col("at") + (WINDOW - 1))).alias("line"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("removed")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           count_as: str | None = None) -> DataFrame:
    """``docs`` with every passage of three lines or more kept only where it first occurs.

    All rows and columns stay; a text may become empty.  Null texts stay null.  Rows equal in id and
    text are treated alike.  ``count_as`` names a column to add with the number of removed lines.
    """
    own = [f"_{k}_{'_'.join(docs.columns)}" for k in ("hash", "id", "removed")]
    marked = docs.withColumn(own[0], F.xxhash64(text_col))
    lines = F.split(F.col(text_col), "\n")
    removed = repeated_lines(marked.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(own[0]).alias("text_hash"), lines.alias("lines"))).select(
        F.col("doc_id").alias(own[1]), F.col("text_hash").alias(own[0] + "2"), F.col("removed").alias(own[2]))
    joined = marked.join(removed, F.col(id_col).eqNullSafe(F.col(own[1])) & (F.col(own[0]) == F.col(own[0] + "2")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(own[2]))
    text = F.when(F.col(own[2]).isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if count_as:
        columns.append(F.coalesce(F.size(own[2]), F.lit(0)).alias(count_as))
    return joined.select(columns)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that occurred before, and how many lines went."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs, count_as="n_removed_lines")
