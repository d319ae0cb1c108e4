"""Mixing a corpus to target domain weights with soft domain membership.

A classifier trained on rows that name their domain gives each document a probability for every
domain.  Projected-gradient least squares then fits a rate for each document, never below a given
least one, so that the expected number of words of each domain meets its target.  A step needs one
sum for each domain over all documents; no document's rate leaves the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marquee.llm import words
from marquee.llm.common import read_table, slices, texts, written

_BUCKETS = 1 << 16
#: Documents that the domain classifier learns from, at most (about).
MAX_ROWS = 20_000
#: N-grams' worth of evidence that a text can give: keeps the membership of mixed texts soft.
_EVIDENCE = 60.0
_TOLERANCE = 1e-4


def _buckets(text: bytes) -> np.ndarray:
    """Bucket of every run of three bytes."""
    data = np.frombuffer(b"  " + text + b" ", np.uint8).astype(np.uint32)
    code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def train_domains(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """(domains, log frequency of each bucket by domain) from (text, domain) rows with both given."""
    def counts(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, domain in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("domain").to_pylist()):
                totals.setdefault(domain, np.zeros(_BUCKETS, np.int64))
                totals[domain] += np.bincount(_buckets(text), minlength=_BUCKETS)
        for domain, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([domain] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(n[used])], ["domain", "bucket", "n"])

    found = (labelled.select("text", "domain").mapInArrow(counts, "domain string, bucket int, n long")
             .groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toPandas())
    domains = sorted(found["domain"].unique())
    table = np.full((len(domains), _BUCKETS), 0.5)
    table[found["domain"].map({d: k for k, d in enumerate(domains)}).to_numpy(int), found["bucket"].to_numpy(int)] += found["n"].to_numpy()
    return domains, np.log(table / table.sum(1, keepdims=True)) if domains else table


def memberships(docs: DataFrame, domains: list[str], logs: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, n_words, membership) of every row; ``membership`` sums to 1 over ``domains``."""
    shared = docs.sparkSession.sparkContext.broadcast(logs.T.copy())

    def rows(batches):
        for batch in slices(batches):
            out, sizes = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                held = _buckets(text)
                score = shared.value[held].mean(0) * min(len(held), _EVIDENCE)
                p = np.exp(score - score.max())
                out.append((p / p.sum()).tolist())
                sizes.append(len(words.word_spans(np.frombuffer(text, np.uint8))[0]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                                              pa.array(out, pa.list_(pa.float64()))], ["doc_id", "text_hash", "n_words", "membership"])

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, membership array<double>")


def _rates(steps: np.ndarray, membership: np.ndarray, least: float) -> np.ndarray:
    """Rates after all gradient steps so far, each followed by the projection to at least ``least``."""
    rates = np.ones(len(membership))
    for step in steps:
        rates = np.maximum(least, rates - membership @ step)
    return rates


def fit_steps(members: DataFrame, targets: np.ndarray, least: float = 0.0, most_steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """(gradient steps, expected words by domain that they reach) for words ``targets`` by domain.

    A document's rate follows from its membership and the steps alone.  The fit ends at a relative
    error of 0.01% or after ``most_steps``.
    """
    def sums(steps):
        def rows(batches):
            total = np.zeros((len(targets), len(targets) + 1))
            for batch in slices(batches):
                p = np.array(batch.column("membership").to_pylist(), float).reshape(batch.num_rows, len(targets))
                n, rates = np.array(batch.column("n_words").to_pylist(), float), _rates(steps, p, least)
                moving = n * ((rates > least) | (least == 0) & (rates > 0))
                total += np.column_stack(((p * moving[:, None]).T @ p, (n * rates) @ p))
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

        found = members.select("n_words", "membership").mapInArrow(rows, "at int, value double").groupBy("at").agg(F.sum("value").alias("v"))
        values = {r["at"]: r["v"] for r in found.collect()}
        return np.array([values.get(k, 0.0) for k in range(len(targets) * (len(targets) + 1))]).reshape(len(targets), -1)

    steps = np.zeros((0, len(targets)))
    for _ in range(most_steps):
        found = sums(steps)
        curve, reached = found[:, :-1], found[:, -1]
        if not targets.sum() or np.abs(reached - targets).max() <= _TOLERANCE * targets.sum():
            break
        # the gradient of the squared error, scaled by the curvature over the rates that can still move
        step = np.linalg.solve(curve + 1e-9 * (np.trace(curve) + 1) * np.eye(len(targets)), reached - targets)
        steps = np.vstack((steps, step))
    return steps, reached


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, least: float = 0.0,
                 smoothing: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, n_words, membership, rate) of every row of ``docs``.

    ``labelled`` has ``text`` and ``domain``.  ``weights`` gives each domain's target share of the
    words; by default the corpus' shares to the power ``smoothing``, which raises small domains.
    With ``least`` 0 the corpus keeps its number of words; with ``least`` 1 it grows until no domain
    has to lose any.  Null and empty texts have no words and keep a defined rate.  Without a labelled
    row every rate is 1.
    """
    docs = texts(docs, id_col, text_col)
    domains, logs = train_domains(labelled.where("text IS NOT NULL AND domain IS NOT NULL"))
    if not domains:
        domains, logs = ["all"], np.zeros((1, _BUCKETS))
    members = written(memberships(docs, domains, logs), "memberships")
    now = np.array([r[0] or 0.0 for r in [members.agg(F.sum(F.col("n_words") * F.col("membership")[k])).first() for k in range(len(domains))]])
    share = np.array([weights.get(d, 0.0) for d in domains]) if weights else now ** smoothing
    share = share / share.sum() if share.sum() else share
    held = now > 0
    total = (now[held] / np.maximum(share[held], 1e-9)).max() if least and held.any() else now.sum()
    steps, _ = fit_steps(members, share * total, least)

    def rows(batches):
        for batch in slices(batches):
            p = np.array(batch.column("membership").to_pylist(), float).reshape(batch.num_rows, len(domains))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(steps, p, least))], [*batch.schema.names, "rate"])

    return members.mapInArrow(rows, StructType([*members.schema, StructField("rate", DoubleType())]))


def language_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use every document so that the languages' shares of the words even out."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing_rates(docs, language_sample(docs)).drop("text_hash")


def language_sample(docs: DataFrame) -> DataFrame:
    """(text, domain) of about ``MAX_ROWS`` documents at most that name their language."""
    total = docs.count()
    share = min(1.0, MAX_ROWS / total) if total else 1.0
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text", F.col("lang").alias("domain"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated by its rate, at least once.

    The fraction of a rate is settled by a hash of the row's id and text, the same in every run.
    """
    rates = mixing_rates(docs, language_sample(docs), least=1.0)
    names = [f"_{k}_{'_'.join(docs.columns)}" for k in ("id", "hash", "copies", "copy")]
    chance = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    copies = rates.select(F.col("doc_id").alias(names[0]), F.col("text_hash").alias(names[1]), F.floor(F.col("rate") + chance).cast("int").alias(names[2]))
    copies = copies.where(F.col(names[2]) > 1).distinct()
    key = F.col("doc_id").eqNullSafe(F.col(names[0])) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(names[1]))
    return (docs.join(copies, key, "left")
            .withColumn(names[3], F.explode(F.sequence(F.lit(1), F.coalesce(names[2], F.lit(1))))).select(docs.columns))
