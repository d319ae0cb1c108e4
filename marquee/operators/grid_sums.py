"""Residual sums at many shrinkage values in one pass over the rows.

An effect with a key per user has too many keys to keep an array of grid
values for each, and so has a row.  Here the rows are shuffled by that key as
plain numbers, unless they lie together by it; the effect is worked out, used and dropped user by user, and
only sums per value of the remaining, few-valued keys leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "part int, codes array<long>, n long, s array<double>"
#: Parts of the sums: fitted rows by key i have part i, scored ones part SCORED + i.
SCORED, SQUARES, CELLS = 100, 200, 201
_ROWS = 8192  # rows that are spread over the grid at once
_NULL = -(1 << 63)


def code_of(df: DataFrame, key: str) -> Column:
    """The key as a long: whole numbers as they are, anything else by its hash; null is a value."""
    if df.schema[key].dataType.typeName() in ("byte", "short", "integer", "long"):
        return F.coalesce(F.col(key).cast("long"), F.lit(_NULL))
    return F.xxhash64(key)


def shrunken(rule: str, n: np.ndarray, s: np.ndarray, lam: np.ndarray) -> np.ndarray:
    """Effects of keys with ``n`` rows and residual sums ``s`` at every value of ``lam``."""
    if rule == "mean":
        lam = np.zeros_like(lam)
    elif rule == "mean_shrunk":
        s = s / n
    return s / (n + lam)


class _Sums:
    """Counts and sums of grid arrays per code."""

    def __init__(self, size: int):
        self.at: dict[int, int] = {}
        self.n, self.s = np.zeros(64, np.int64), np.zeros((64, size))

    def add(self, codes: np.ndarray, n: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(codes, kind="stable")
        found, starts = np.unique(codes[order], return_index=True)
        at = np.array([self.at.setdefault(c, len(self.at)) for c in found.tolist()], np.int64)
        while len(self.at) > len(self.n):
            self.n, self.s = np.concatenate([self.n, np.zeros_like(self.n)]), np.concatenate([self.s, np.zeros_like(self.s)])
        self.n[at] += np.add.reduceat(n[order], starts)
        self.s[at] += np.add.reduceat(values[order], starts)

    def batches(self, part: int) -> Iterator[pa.RecordBatch]:
        codes = np.fromiter(self.at, np.int64, len(self.at))
        for lo in range(0, len(codes), _ROWS):
            hi = min(lo + _ROWS, len(codes))
            yield _batch(part, codes[lo:hi, None], self.n[lo:hi], self.s[lo:hi])


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def _batch(part: int, codes: np.ndarray, n: np.ndarray, s: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), part, np.int32)), _lists(codes), pa.array(n), _lists(s)],
                                      ["part", "codes", "n", "s"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted rows as columns, cut only between values of the first column."""
    held: list[list[np.ndarray]] = []
    joined = lambda: [np.concatenate(c) for c in zip(*held)]
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        key = columns[0]
        if held and held[0][0][0] != key[0]:
            yield joined()
            held = []
        last = int(np.searchsorted(key, key[-1]))
        if last:
            held.append([c[:last] for c in columns])
            yield joined()
            held = []
        held.append([c[last:] for c in columns])
    if held:
        yield joined()


def _pass(first: tuple[str, list[float]] | None, own: tuple[str, list[float]], keys: int) -> Callable:
    """Sums over rows (own key, surplus, fits, n and s of the first effect, codes of the other keys), sorted by the own key."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lam = np.array(own[1])
        size = len(lam)
        fitted, scored = [_Sums(size) for _ in range(keys)], [_Sums(size) for _ in range(keys)]
        squares, n_scored = np.zeros(size), 0
        cells: list[np.ndarray] = []
        for key, surplus, fits, n0, s0, *codes in whole_groups(batches):
            def left(at: np.ndarray) -> np.ndarray:
                """The surplus that the first effect leaves of the rows ``at``, over the grid."""
                out = np.repeat(surplus[at, None], size, axis=1)
                return out if first is None else out - shrunken(first[0], n0[at, None], s0[at, None], np.array(first[1]))

            group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            n, s = np.bincount(group, fits), np.zeros((group[-1] + 1, size))
            used = np.flatnonzero(fits)
            blocks = [used[lo:lo + _ROWS] for lo in range(0, len(used), _ROWS)]
            kept = None
            for at in blocks:
                kept = left(at)
                starts = np.flatnonzero(np.concatenate([[True], group[at][1:] != group[at][:-1]]))
                s[group[at][starts]] += np.add.reduceat(kept, starts)
            effect = shrunken(own[0], np.maximum(n, 1)[:, None], s, lam)
            for at in blocks:
                rest = (kept if len(blocks) == 1 else left(at)) - effect[group[at]]
                for by, code in zip(fitted, codes):
                    by.add(code[at], np.ones(len(at), np.int64), rest)
            others = np.flatnonzero(~fits)
            for at in (others[lo:lo + _ROWS] for lo in range(0, len(others), _ROWS)):
                rest = left(at) - effect[group[at]]
                for by, code in zip(scored, codes):
                    by.add(code[at], np.ones(len(at), np.int64), rest)
                squares += (rest * rest).sum(axis=0)
                n_scored += len(at)
                cells.append(np.stack([code[at] for code in codes], axis=1))
        for i in range(keys):
            yield from fitted[i].batches(i)
            yield from scored[i].batches(SCORED + i)
        if n_scored:
            yield _batch(SQUARES, np.zeros((1, 1), np.int64), np.array([n_scored]), squares[None, :])
            found, n = np.unique(np.concatenate(cells), axis=0, return_counts=True)
            for lo in range(0, len(n), _ROWS):
                yield _batch(CELLS, found[lo:lo + _ROWS], n[lo:lo + _ROWS].astype(np.int64), np.zeros((len(n[lo:lo + _ROWS]), 0)))

    return sums


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple, list] = {}
    for batch in batches:
        s, offsets = batch["s"].flatten().to_numpy(zero_copy_only=False), batch["s"].offsets.to_numpy()
        offsets = offsets - offsets[0]
        for i, (part, codes, n) in enumerate(zip(*(batch[c].to_pylist() for c in ("part", "codes", "n")))):
            values = s[offsets[i]:offsets[i + 1]]
            total = sums.get((part, *codes))
            if total is None:
                sums[(part, *codes)] = [n, values.copy()]
            else:
                total[0] += n
                total[1] += values
    for (part, *codes), (n, s) in sums.items():
        yield _batch(part, np.array([codes], np.int64), np.array([n]), s[None, :])


def _gathered(df: DataFrame) -> DataFrame:
    return df.repartition("part", "codes").mapInArrow(_totals, SCHEMA)


def added(df: DataFrame) -> DataFrame:
    """Per part and codes: the sum of ``n`` and the element-wise sum of ``s``, added up in each task before they meet."""
    return _gathered(df.select("part", "codes", "n", "s").mapInArrow(_totals, SCHEMA))


def grid_sums(rows: DataFrame, keys: list[str], first: tuple[str, list[float]] | None, own: tuple[str, list[float]]) -> DataFrame:
    """What the first and the own effect leave of ``rows``, summed at every grid value by each of ``keys``.

    ``rows`` holds ``_own`` (the own effect's key or its code, a whole number), ``_surplus``, ``_fits``, ``_n`` and ``_s`` (the first
    effect's count and sum) and the codes ``keys``.  ``first`` and ``own`` are an effect's rule and its shrinkage
    values.  Rows that do not fit are only scored: their sums, squares and counts come apart.  The window brings the
    rows of each own key together, in order; rows that lie so already, as in a bucketed table, are not shuffled.
    """
    fitting = F.count_if("_fits").over(Window.partitionBy("_own"))
    sent = (rows.withColumn("_fitting", fitting).where("_fitting > 0")  # other keys have no effect, and their rows no score
            .select(code_of(rows, "_own").alias("_own"), "_surplus", "_fits", "_n", "_s", *keys))
    return _gathered(sent.mapInArrow(_pass(first, own, len(keys)), SCHEMA))
