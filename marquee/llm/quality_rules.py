"""Quality rules: plain text figures, then likeness to trusted text against the raw corpus.

Every word and every pair of neighbouring words falls into a hashed bucket.  Two multinomials over
the buckets, one of documents labelled good and one of the whole corpus, give each bucket a log
ratio.  A document's score is the mean ratio of its n-grams, so that long and short texts compare,
and one fixed threshold decides on every document.  All of it runs as built-in Spark functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table, sampled_labels, texts

BUCKETS = 16_384
#: Labelled good documents that make up the trusted text, at most (about).
MAX_TRUSTED = 40_000
#: Least mean log ratio of a document that is kept.
THRESHOLD = -0.15
SPACES = " \t\n\x0b\f\r"
SIGNS = "#*$%&|<>"


def word_array(text: Column) -> Column:
    """The runs of characters other than blank, tab, line feed, vertical tab, form feed and return."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _hashed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``hashes`` of its words and the bucket of each word and pair in ``grams``."""
    docs = docs.withColumn("hashes", F.transform(word_array(F.col("text")), lambda w: F.xxhash64(w)))
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    pairs = F.zip_with(F.slice("hashes", 1, F.greatest(F.size("hashes") - 1, F.lit(0))),
                       F.slice("hashes", 2, F.greatest(F.size("hashes"), F.lit(1))), lambda a, b: bucket(F.xxhash64(a, b)))
    return docs.withColumn("grams", F.concat(F.transform("hashes", bucket), pairs))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log of a bucket's share in the texts of the ``trusted`` ids over its share in all texts.

    Half a count is added to each bucket.  The result has one number per bucket; without any trusted text
    all are 0, so that no document is dropped for its score.
    """
    marked = texts(docs).join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("good"))), "doc_id", "left")
    # explode() would add a filter that works out the n-grams a second time
    counts = (_hashed(marked).select("good", F.explode_outer("grams").alias("bucket")).where("bucket IS NOT NULL")
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("good")))
    found = {r["bucket"]: (r["n"], r["good"]) for r in counts.collect()}
    raw, good = (sum(n[k] for n in found.values()) + BUCKETS / 2 for k in (0, 1))
    if good == BUCKETS / 2:
        return [0.0] * BUCKETS
    each = (found.get(b, (0, 0)) for b in range(BUCKETS))
    return [log((g + 0.5) / good) - log((n + 0.5) / raw) for n, g in each]


def text_figures(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text`` and ``hashes``) with the counts that the base rules look at."""
    text, hashes = F.col("text"), F.col("hashes")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    n = F.size("hashes")
    fives = F.when(n >= 5, F.transform(F.slice(hashes, 1, F.greatest(n - 4, F.lit(1))), lambda h, i: F.xxhash64(
        h, *(F.get(hashes, i + k) for k in range(1, 5))))).otherwise(F.array().cast("array<bigint>"))
    docs = (docs.withColumn("lines", lines).withColumn("fives", fives)
            .withColumn("placed", F.when(F.size(F.array_distinct("fives")) < F.size("fives"), F.sort_array(
                F.transform("fives", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    same = lambda i: F.get("placed", i)["h"]
    docs = docs.withColumn("repeated", F.sort_array(F.transform(F.filter(
        "placed", lambda x, i: F.coalesce(same(i + 1) == x["h"], F.lit(False)) | ((i > 0) & (same(F.greatest(i - 1, F.lit(0))) == x["h"]))),
        lambda x: x["i"])))
    covered = F.aggregate(F.transform("repeated", lambda p, i: F.least(F.lit(5), F.coalesce(
        F.get("repeated", i + 1) - p, F.lit(5)))), F.lit(0).cast("long"), lambda total, w: total + w)
    length = lambda dropped: F.length(F.translate(text, dropped, ""))
    return docs.select(
        "*", n.cast("long").alias("n_words"), length(SPACES).cast("long").alias("word_chars"),
        (F.length(text) - length(SIGNS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def quality_verdicts(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The figures, ``score`` and verdict of every row.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in repeated runs of five.
    ``kept``: not so, and the score reaches ``threshold``.  A null text counts as empty; a text
    without words scores 0.
    """
    weights = F.split(F.lit(" ".join(f"{r:.5f}" for r in ratios)), " ").cast("array<double>")  # a constant
    total = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get(weights, g))
    scored = text_figures(_hashed(texts(docs, id_col, text_col))).withColumn(
        "score", F.coalesce(total / F.nullif(F.size("grams"), F.lit(0)), F.lit(0.0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep: text figures first, then likeness to documents labelled good."""
    docs = read_table(spark, sf_dir, "documents")
    good = sampled_labels(read_table(spark, sf_dir, "labels"), "quality", MAX_TRUSTED).where("label = 1")
    return quality_verdicts(docs, log_ratios(docs, good))
