"""Toxicity scores from a linear classifier over character n-grams, scaled by naive Bayes ratios.

A text's features say which hashed character n-grams it holds.  Each is scaled by the log ratio of
its smoothed frequency in toxic and other labelled texts.  Only n-grams that are much likelier in toxic
texts take part, at most ``features`` of them, and none may speak for a text: one insult makes a text
toxic, however long and harmless the rest is.  For the same reason the border lies close to what nearly
all harmless labelled texts score, not half-way to the toxic ones, which mostly hold several insults.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import held_out, labelled_sample, read_table, slices, texts

_BUCKET_BITS = 20
_SIZES = (4, 5, 6, 7)
#: Labelled texts that the classifier learns from, at most (about).
MAX_ROWS = 40_000
#: Least log ratio of a feature.
_TELLING = 3.0
#: The border: so far from this quantile of the harmless texts' sums to that one of the toxic texts'.
_HARMLESS, _TOXIC, _WAY = 0.998, 0.1, 0.12
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def gram_buckets(text: bytes) -> list[np.ndarray]:
    """Bucket of every run of 4 to 7 bytes, letters A-Z as a-z; a blank stands before and after the text."""
    data = _LOWER[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint64)
    code, out = data, []
    for k in range(1, max(_SIZES)):
        code = (code[:-1] << np.uint64(8)) | data[k:]
        if k + 1 in _SIZES:
            out.append(((code + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
    return out


@dataclass
class Model:
    """Weight of each chosen n-gram bucket (0: not chosen), and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        found = np.concatenate(gram_buckets(text))
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-(self.intercept + self.weights[found].sum()))))


def _gram_counts(batches):
    """Per label and bucket: the texts of this task that hold the n-gram, and one row for all texts."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    rows = [0, 0]
    for batch in slices(batches):
        for text, label in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("label").to_pylist()):
            label = int(label > 0)
            counts[label, np.unique(np.concatenate(gram_buckets(text)))] += 1
            rows[label] += 1
    for label in (0, 1):
        held = np.flatnonzero(counts[label])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, -1), pa.int32()), pa.array(np.full(len(held) + 1, label), pa.int32()),
             pa.array(np.append(counts[label][held], rows[label]), pa.int64())], ["bucket", "label", "n"])


def _log_ratios(sample: DataFrame, features: int) -> tuple[np.ndarray, float] | None:
    """Naive Bayes log ratio of the ``features`` surest buckets (0 elsewhere), and the prior's."""
    counts = (sample.mapInArrow(_gram_counts, "bucket int, label int, n long").groupBy("bucket")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other")))
    total = counts.where("bucket = -1").first()
    if total is None or not total["toxic"] or not total["other"]:
        return None
    rate = lambda c, n: (F.col(c) + 0.5) / (n + 1.0)
    ratio = F.log(rate("toxic", total["toxic"]) / rate("other", total["other"]))
    pooled = (F.col("toxic") + F.col("other") + 1.0) / (total["toxic"] + total["other"] + 2.0)
    error = F.sqrt(pooled * (1 - pooled) * (1 / total["toxic"] + 1 / total["other"]))
    sure = F.abs(rate("toxic", total["toxic"]) - rate("other", total["other"])) / error
    best = (counts.where("bucket >= 0").select("bucket", ratio.alias("ratio"), sure.alias("sure"))
            .where((F.col("sure") > 4) & (F.col("ratio") > _TELLING)).orderBy(F.desc("sure"), "bucket").limit(features).collect())
    ratios = np.zeros(1 << _BUCKET_BITS)
    ratios[[r["bucket"] for r in best]] = [r["ratio"] for r in best]
    return ratios, float(np.log(total["toxic"] / total["other"]))


def _fitted(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, prior: float, penalty: float) -> Model:
    """Ridge-penalised logistic regression without negative weights, by accelerated projected gradient steps."""
    chosen = np.flatnonzero(ratios)
    column = np.zeros(len(ratios), np.int64)
    column[chosen] = np.arange(len(chosen))
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col_of = column[np.concatenate(rows)] if len(row_of) else row_of
    value, width = ratios[chosen][col_of], len(chosen)

    def ahead(w):
        return np.bincount(row_of, value * w[col_of], len(rows)) + w[-1]

    def back(v):
        return np.append(np.bincount(col_of, value * v[row_of], width)[:width], v.sum())

    way = np.ones(width + 1)
    for _ in range(20):  # the greatest curvature, which bounds the steps
        way = back(ahead(way))
        curve = np.linalg.norm(way)
        way /= curve
    keep = np.append(np.full(width, penalty), 0)
    w = at = np.append(np.zeros(width), prior)
    pace = 1.0
    for _ in range(300):
        step = at - (back(1 / (1 + np.exp(-ahead(at))) - labels) + keep * at) / (curve / 4 + penalty)
        step[:-1] = np.maximum(step[:-1], 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        if (at - step) @ (step - w) > 0:
            at, faster = step, 1.0
        else:
            at = step + (pace - 1) / faster * (step - w)
        w, pace = step, faster
    sums = ahead(np.append(w[:-1], 0))
    low, high = np.quantile(sums[labels == 0], _HARMLESS), np.quantile(sums[labels == 1], _TOXIC)
    weights = np.zeros(len(ratios))
    weights[chosen] = w[:-1] * ratios[chosen]
    return Model(weights, -float(low + _WAY * (high - low)) if high > low else float(w[-1]))


def train(sample: DataFrame, features: int = 4096, penalty: float = 1.0) -> Model:
    """The classifier for a bounded (text, label) sample; all scores are 0 if it lacks a toxic row.

    The n-grams are counted on the executors.  Only the chosen ones of each sampled text (a few
    dozen numbers) come to the driver for the fit.
    """
    found = _log_ratios(sample, features)
    if found is None:
        return Model(np.zeros(1 << _BUCKET_BITS), -20.0)
    ratios, prior = found
    shared = sample.sparkSession.sparkContext.broadcast(ratios != 0)

    def chosen(batches):
        for batch in slices(batches):
            out = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                held = np.concatenate(gram_buckets(text))
                out.append(np.unique(held[shared.value[held]]).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column("label")], ["held", "label"])

    rows = sample.select("text", "label").mapInArrow(chosen, "held binary, label int").toPandas()
    return _fitted([np.frombuffer(r, "<i4") for r in rows["held"]], (rows["label"] > 0).to_numpy(float), ratios, prior, penalty)


def toxicity_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row: 0 to 1, from the whole text.  Null and empty texts get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in slices(batches):
            scores = [shared.value.score(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    docs = texts(docs, id_col, text_col)
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the held-out fifth of the ids."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", MAX_ROWS))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not call toxic, with all their columns."""
    model = train(labelled_sample(docs, labels, "toxic", MAX_ROWS))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in slices(batches):
            column = batch.column(batch.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([shared.value.score(t or b"") < 0.5 for t in column], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
