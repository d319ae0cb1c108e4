"""Shared helpers: input columns, written stages, bounded labelled samples."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import work_root


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (null text: empty), so that no other column can clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches, rows: int = 500):
    """The Arrow ``batches`` in slices of at most ``rows`` rows, which bounds what a task holds as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet in the shared work folder, read back: cuts the lineage and survives lost executors."""
    path = f"{work_root(df.sparkSession)}/marquee-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


#: Buckets of a row key, of which ``in_buckets_of`` broadcasts those in use: a few megabytes at most.
_BUCKETS = 1 << 20


def in_buckets_of(docs: DataFrame, keys: DataFrame, key: str, inside: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``key`` may be in ``keys``, or with ``inside=False`` those whose key is not.

    Only the rows that may match need to be shuffled for a join, which saves moving most texts while
    ``keys`` are few.  With many keys all rows may match, and nothing is lost.
    """
    bucket = F.pmod(F.col(key), F.lit(_BUCKETS)).alias("_bucket")
    used = F.broadcast(keys.select(bucket).distinct())
    return docs.withColumn("_bucket", F.pmod(F.col(key), F.lit(_BUCKETS))).join(
        used, "_bucket", "left_semi" if inside else "left_anti").drop("_bucket")


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the ids (by CRC-32 of their text) that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sampled_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, label) of about ``max_rows`` labelled documents at most, held-out ids excluded.

    The sample is the labelled ids whose hash lies below a threshold set from their number, so it
    is the same at any partitioning and small enough to broadcast.  Null ids and labels are left
    out; an id labelled twice takes the larger label.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    total = usable.count()
    share = min(1.0, max_rows / total) if total else 1.0
    return (usable.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of the ``sampled_labels``.  Only their ids are broadcast; no text is shuffled."""
    return written(texts(docs).join(F.broadcast(sampled_labels(labels, label, max_rows)), "doc_id"), "labelled")
