"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes cuts a text wherever its content says so, hence an insertion moves
no cut but those near it.  Cutting is normalised: up to the usual chunk size only rare hash values
cut, beyond it common ones, which keeps chunk sizes close together.  The fingerprint is the set of
chunk digests with the bytes each covers, and the likeness of two texts is the share of bytes in
common chunks.  Letters A-Z count as a-z, and all white space as blanks.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.common import slices
from marquee.llm.words import mix

LEAST, USUAL, MOST = 12, 40, 160
_RARE, _COMMON = np.uint32(0x7F << 24), np.uint32(0x0F << 24)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
_GEAR = (mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_ENTRY = np.dtype([("digest", "<u4"), ("bytes", "<u4")])


def cuts(data: np.ndarray) -> list[int]:
    """Chunk borders of normalised bytes, the start and the end included."""
    gear = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        longer = gear.copy()
        longer[span:] += gear[:-span] << np.uint32(span)
        gear = longer
    common = (np.flatnonzero((gear & _COMMON) == 0) + 1).tolist()
    rare = (np.flatnonzero((gear & _RARE) == 0) + 1).tolist()
    borders, at, end = [0], 0, len(data)
    while end - at > LEAST:
        k = bisect_left(rare, at + LEAST)
        cut = rare[k] if k < len(rare) and rare[k] < at + USUAL else 0
        if not cut:
            k = bisect_left(common, at + USUAL)
            cut = min(common[k] if k < len(common) else end, at + MOST, end)
        borders.append(at := cut)
    if at < end:
        borders.append(end)
    return borders


def fingerprint(text: bytes) -> str:
    """Base64 of (digest, covered bytes) pairs in ascending order; empty for an empty text."""
    if not text:
        return ""
    data = _PLAIN[np.frombuffer(text, np.uint8)]
    borders = np.array(cuts(data))
    starts, sizes = borders[:-1], np.diff(borders)
    inside = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
    sums = np.add.reduceat(mix(data.astype(np.uint64) + (inside << np.uint64(8))), starts)
    digests, place = np.unique((mix(sums + sizes.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32), return_inverse=True)
    found = np.empty(len(digests), _ENTRY)
    found["digest"], found["bytes"] = digests, np.bincount(place, sizes)
    return base64.b64encode(found.tobytes()).decode()


def _common(a: str, b: str) -> tuple[int, int, int]:
    """Bytes in common chunks, and the bytes of each text."""
    x, y = (np.frombuffer(base64.b64decode(s), _ENTRY) for s in (a, b))
    _, i, j = np.intersect1d(x["digest"], y["digest"], True, True)
    return tuple(int(v.sum(dtype=np.int64)) for v in (np.minimum(x["bytes"][i], y["bytes"][j]), x["bytes"], y["bytes"]))


def likeness(a: str, b: str) -> float:
    """Bytes in common chunks over the bytes of the longer text: 1 for equal texts, two empty ones included."""
    common, x, y = _common(a, b)
    return common / max(x, y) if x and y else float(x == y)


def containment(a: str, b: str) -> float:
    """Bytes in common chunks over the bytes of the shorter text: near 1 where it stands whole in the other one."""
    common, x, y = _common(a, b)
    return common / min(x, y) if x and y else float(x == y)


def with_fingerprints(docs: DataFrame, prints: dict[str, str], near: dict[str, tuple[str, str]] | None = None,
                      contained: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with each text column of ``prints`` replaced by its fingerprint, under the given name.

    ``near`` and ``contained`` name columns with the likeness and the containment of two of the
    fingerprints.  Null texts count as empty.  A column named as a new one is replaced, all others stay
    as they are; a row needs nothing but itself.
    """
    measures = {name: (likeness, *two) for name, two in (near or {}).items()} | {
        name: (containment, *two) for name, two in (contained or {}).items()}
    kept = [f for f in docs.schema if f.name not in {*prints, *prints.values(), *measures}]

    def rows(batches):
        for batch in slices(batches):
            made = {new: [fingerprint(t or b"") for t in batch.column(old).cast(pa.binary()).to_pylist()]
                    for old, new in prints.items()}
            alike = [pa.array([measure(*two) for two in zip(made[a], made[b])], pa.float64()) for measure, a, b in measures.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept),
                                              *(pa.array(v, pa.string()) for v in made.values()), *alike],
                                             [*(f.name for f in kept), *made, *measures])

    schema = docs.select([f.name for f in kept]).schema
    for name in prints.values():
        schema = schema.add(name, "string")
    for name in measures:
        schema = schema.add(name, "double")
    return docs.mapInArrow(rows, schema)
