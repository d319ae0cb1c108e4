"""Quality scores: ridge regression on random Fourier features of document statistics, calibrated.

Random cosine features approximate a Gaussian kernel over a few dozen statistics of a text.  Each
task sums its share of the normal equations, so that the fit costs one small matrix whatever the
number of labelled documents.  Isotonic regression turns the ridge scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.llm.common import held_out, read_table, slices, texts, written

FEATURES = 256
_BINS = 400
_UPPER, _DIGIT, _PUNCTUATION, _SIGN = (np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"-()", b"#*$%&|<>{}[]=+_~^@/\\"))


def statistics(text: bytes) -> np.ndarray:
    """Length, word, repetition, line and character figures of a text, each of moderate size."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = words.word_spans(data)
    n, size = len(starts), max(1, len(data))
    if not n:
        return np.zeros(20)
    hashes = words.word_hashes(data, starts, ends)
    lengths = ends - starts
    _, counts = np.unique(hashes, return_counts=True)
    pairs = words.shingle_hashes(hashes, 2)
    fives = words.shingle_hashes(hashes, 5)
    share = counts / n
    bytes_used = np.bincount(data, minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    last = data[ends - 1]
    return np.array([
        np.log1p(n), np.log1p(len(lines)), np.log1p(n / len(lines)), lengths.mean(), lengths.std(), (lengths <= 3).mean(),
        len(counts) / n, share.max(), -(share * np.log(share)).sum() / np.log(n + 1.0), len(np.unique(pairs)) / len(pairs),
        len(np.unique(fives)) / len(fives), (hashes[1:] == hashes[:-1]).sum() / n, len(set(lines)) / len(lines),
        bytes_used[_UPPER].sum() / size, bytes_used[_DIGIT].sum() / size, bytes_used[_PUNCTUATION].sum() / size,
        bytes_used[_SIGN].sum() / size, _SIGN[last].mean(), _UPPER[data[starts]].mean(), (bytes_used[128:].sum()) / size])


@dataclass
class Model:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return _fourier((stats - self.centre) / self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def _fourier(x: np.ndarray, width: float = 4.0) -> np.ndarray:
    rng = np.random.default_rng(11)
    directions, phases = rng.normal(0, 1 / width, (x.shape[1], FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack((np.sqrt(2 / FEATURES) * np.cos(x @ directions + phases), np.ones((len(x), 1))))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, stats) of every row, from the whole text; a text without words has zeros."""
    docs = texts(docs, id_col, text_col)

    def rows(batches):
        for batch in slices(batches):
            stats = [statistics(t).tolist() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("stats").to_pylist(), float).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part) -> np.ndarray:
    """Sum over all tasks of the arrays that ``part(stats, labels)`` gives for each batch.

    The tasks' arrays are added line by line on the executors; only the sum comes to the driver.
    """
    def sums(batches):
        total = None
        for batch in slices(batches):
            if batch.num_rows:
                here = part(_matrix(batch), np.array(batch.column("label").to_pylist(), float))
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array(total.tolist(), pa.list_(pa.float64()))], ["line", "values"])

    lines = (rows.select("stats", "label").coalesce(64).mapInArrow(sums, "line int, values array<double>")
             .select("line", F.posexplode("values").alias("place", "value"))
             .groupBy("line", "place").agg(F.sum("value").alias("value"))
             .groupBy("line").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("values"))
             .select("line", "values.value").orderBy("line").collect())
    return np.array([r["value"] for r in lines])


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence: neighbours that violate the order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, many = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += many
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def train(rows: DataFrame, ridge: float = 1e-3) -> Model | None:
    """The scorer for all (stats, label) rows; None without any."""
    moments = _summed(rows, lambda x, y: np.stack((np.ones(x.shape[1]) * len(x), x.sum(0), (x * x).sum(0))))
    if not len(moments):
        return None
    count, centre = moments[0, 0], moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / moments[0] - centre ** 2, 1e-12)) + 1e-6

    def equations(x, y):
        z = _fourier((x - centre) / scale)
        return np.vstack((z.T @ z, y @ z))

    sums = _summed(rows, equations)
    weights = np.linalg.solve(sums[:-1] + ridge * count / FEATURES * np.eye(FEATURES + 1), sums[-1])
    model = Model(centre, scale, weights, np.zeros(1), np.zeros(1))
    edges = np.linspace(-0.5, 1.5, _BINS + 1)

    def bins(x, y):
        at = np.clip(np.searchsorted(edges, model.raw(x)) - 1, 0, _BINS - 1)
        return np.stack((np.bincount(at, minlength=_BINS), np.bincount(at, y, _BINS))).astype(float)

    totals, good = _summed(rows, bins)
    used = totals > 0
    model.steps = ((edges[1:] + edges[:-1]) / 2)[used]
    model.levels = _isotonic((good / np.maximum(totals, 1))[used], totals[used])
    return model


def quality_scores(stats: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score) for rows of ``document_statistics``; without a model every score is 0.5."""
    if model is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in slices(batches):
            scores = shared.value.score(_matrix(batch)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return stats.mapInArrow(rows, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a regression that never saw the held-out fifth of the ids."""
    stats = written(document_statistics(read_table(spark, sf_dir, "documents")), "statistics")
    labels = (read_table(spark, sf_dir, "labels").where(F.col("quality").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("label")))
    model = train(stats.join(labels, "doc_id"))
    return quality_scores(stats, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
