"""Passages that several documents share, found by the hashes of their word windows.

A passage of 50 words is held by two documents when the suffixes that start there agree in their
first 50 words, so suffixes are grouped by the hash of those words instead of being sorted.  To
spare most suffixes, each window of 50 words is filed under one run in it, the one with the least
hash among 32 neighbours: equal windows choose equal runs, whatever stands around them.  Windows
next to each other mostly choose the same run and make up a stretch.  Only stretches whose run
occurs in several documents are looked at, as a whole first and window by window where a stretch
stands in one document alone.  Hashes have 64 bits; no window is compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.llm.common import read_table, slices, texts, written

#: Neighbouring runs of which a window of words chooses one.
CHOICE = 32
#: Least words of a reported passage.  Must be more than CHOICE, so that windows hold that many runs.
LEAST_WORDS = 50
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    runs, part, length, done, out = len(hashes) - size + 1, hashes, 1, 0, np.zeros(1, np.uint64)
    while True:
        if size & length:
            out = words.mix(out * _BASE + part[done:done + runs])
            done += length
        if done == size:
            return out
        part = words.mix(part[:-length] * _BASE + part[length:])
        length *= 2


def stretches(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window of every stretch, hash of its run, hash of every window); a window is the ``least`` words from its position on."""
    data = np.frombuffer(text, np.uint8)
    hashes = words.word_hashes(data, *words.word_spans(data))
    if len(hashes) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = _run_hashes(hashes, least - CHOICE + 1)
    chosen = np.lib.stride_tricks.sliding_window_view(runs, CHOICE).argmin(1) + np.arange(len(hashes) - least + 1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return first, runs[chosen[first]], _run_hashes(hashes, least)


def _lowered(batch: pa.RecordBatch) -> list[bytes]:
    return [t.decode(errors="replace").lower().encode() for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _stretch_rows(least: int):
    def rows(batches):
        for batch in slices(batches):
            owners, columns = [], [[np.zeros(0, np.int64)] for _ in range(4)]
            for row, text in enumerate(_lowered(batch)):
                first, runs, windows = stretches(text, least)
                sizes = np.diff(first, append=len(windows))
                # windows overlap, so that the first, the last and their distance tell the whole stretch
                whole = words.mix(windows[first] * _BASE + windows[first + sizes - 1]) + sizes.astype(np.uint64)
                owners.append(np.full(len(first), row))
                for column, found in zip(columns, (first, sizes, runs.view(np.int64), whole.view(np.int64))):
                    column.append(found)
            row = pa.array(np.concatenate([np.zeros(0, np.int64), *owners]))
            first, sizes, runs, whole = map(np.concatenate, columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("text_hash").take(row), pa.array(first.astype(np.int32)),
                 pa.array(sizes.astype(np.int32)), pa.array(runs), pa.array(whole)],
                ["doc_id", "text_hash", "first", "size", "run", "stretch"])
    return rows


def _window_rows(least: int):
    """The window hashes of the stretches that ``places`` names."""
    def rows(batches):
        for batch in slices(batches):
            names, windows = [], []
            for text, places in zip(_lowered(batch), batch.column("places").to_pylist()):
                found = stretches(text, least)[2].view(np.int64)
                for place in places:
                    names.append(place["stretch"])
                    windows.append(found[place["first"]:place["first"] + place["size"]])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(windows, pa.list_(pa.int64()))], ["stretch", "windows"])
    return rows


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, first, last, other_doc_ids) of every passage that another document holds too.

    The passage is words ``first`` to ``last`` - 1, counted from 0; letter case does not matter.
    ``other_doc_ids`` are documents found to share part of it, at least one.  Rows equal in id and
    text count once; null and empty texts, and those under ``least_words`` words, have no passages.
    """
    docs = texts(docs, id_col, text_col).select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                                F.xxhash64("text").alias("text_hash"))
    owner = F.struct("doc_id", "text_hash")
    places = written(docs.mapInArrow(_stretch_rows(least_words), "doc_id long, text_hash long, first int, size int, run long, stretch long"),
                     "places")
    shared = places.groupBy("run").agg(F.min(owner).alias("a"), F.max(owner).alias("b")).where("a != b").select("run")
    places = written(places.join(shared, "run"), "shared-places")
    # a and b are two holders, the same one if a stretch has no other
    known = written(places.groupBy("run", "stretch", "size").agg(
        F.min(owner).alias("a"), F.max(owner).alias("b"), F.min(F.struct("doc_id", "text_hash", "first")).alias("at")), "stretches")
    # a stretch of one document may share windows with other stretches of its run
    mixed = known.join(known.where("a = b").select("run").distinct(), "run")
    wanted = mixed.groupBy("at.doc_id", "at.text_hash").agg(F.collect_list(F.struct("stretch", "at.first", "size")).alias("places"))
    same = lambda c: F.col(f"d.{c}").eqNullSafe(F.col(f"w.{c}"))
    hashed = (docs.alias("d").join(wanted.alias("w"), same("doc_id") & same("text_hash")).select("text", "places")
              .mapInArrow(_window_rows(least_words), "stretch long, windows array<long>"))
    windows = (written(hashed.join(known.select("stretch", "a", "b"), "stretch"), "windows")
               .select("stretch", "a", "b", F.posexplode("windows").alias("at", "window")))
    held = windows.groupBy("window").agg(F.min("a").alias("a"), F.max("b").alias("b")).where("a != b")
    parts = (windows.where("a = b").select("stretch", "at", "window").join(held, "window")
             .groupBy("stretch").agg(F.min("at").alias("from"), F.max("at").alias("to"), F.min("a").alias("a"), F.max("b").alias("b")))
    whole = known.where("a != b").select("stretch", F.lit(0).alias("from"), (F.col("size") - 1).alias("to"), "a", "b")
    other = lambda c: F.when(F.col(c) != owner, F.col(f"{c}.doc_id")).alias(c)
    return _merged(places.join(whole.unionByName(parts), "stretch").select(
        "doc_id", "text_hash", (F.col("first") + F.col("from")).alias("first"),
        (F.col("first") + F.col("to") + least_words).alias("last"), other("a"), other("b")))


def _merged(matches: DataFrame) -> DataFrame:
    """Overlapping and touching matches of a document as one."""
    own = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_hash", "passage")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.array_union(F.collect_set("a"), F.collect_set("b")).alias("other_doc_ids"))
            .drop("passage"))


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another one."""
    return repeated_passages(read_table(spark, sf_dir, "documents")).drop("text_hash")
