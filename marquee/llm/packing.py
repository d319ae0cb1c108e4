"""Packing of tokenised documents into fixed-length sequences, best fit in decreasing order.

The packing is that of one global best-fit-decreasing run, at any number of documents.  Pieces of
equal length are interchangeable, so the run is planned on the number of pieces of each length: a
table of at most ``capacity`` rows.  Its plan says how many pieces of a length go to which range of
sequences, and every piece finds its own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import read_table, slices, texts, written

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Splits a text as the byte-level vocabulary expects: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 2
SPECIAL = "<|endoftext|>"
#: Words that a task remembers; the first ones it meets hold all common ones.
_KNOWN_WORDS = 400_000
_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Characters that only some libraries count as white space; such texts are encoded whole.
_UNSURE = re.compile("[\x1c-\x1f\x85᠎​﻿]")


def encoder(folder: str, token_bytes: int = 4):
    """A function from a text to its token ids as little-endian unsigned integers of 4 or 2 bytes.

    No token crosses from one blank-led word to the next, so that words are encoded once and then
    looked up.  The string ``<|endoftext|>`` inside a text is that special token.
    """
    import base64

    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
    kind = {2: "H", 4: "I"}[token_bytes]
    pack = lambda text: struct.pack(f"<{len(ids := encoding.encode(text, allowed_special='all'))}{kind}", *ids)

    class Known(dict):
        def __missing__(self, word):
            ids = pack(word)
            if len(self) < _KNOWN_WORDS:
                self[word] = ids
            return ids

    known = Known()
    return lambda text: pack(text) if _UNSURE.search(text) or SPECIAL in text else b"".join([known[w] for w in _WORDS.findall(text)])


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, token_bytes: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens, cut where longer than ``capacity``.

    A document ends in the end-of-text id; a null or empty text is that id alone.  Of a longer one
    the first piece takes the remainder and all others are full.  ``ids`` holds little-endian
    unsigned integers of ``token_bytes`` (4 or 2) each.
    """
    def rows(batches):
        encode, end = encoder(tokenizer_dir, token_bytes), END_OF_TEXT.to_bytes(token_bytes, "little")
        for batch in slices(batches):
            out = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = encode(text) + end
                total = len(ids) // token_bytes
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                out += [(doc_id, k, a, b - a, ids[token_bytes * a:token_bytes * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out), kinds)] if out else
                                             [pa.array([], k) for k in kinds], ["doc_id", "piece", "start", "length", "ids"])

    docs = texts(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {kind}, piece int, start long, length long, ids binary")


class TightestFit:
    """Segment tree over the remaining capacities 0..capacity: the least open one that still fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, remaining: int, ranges: int) -> None:
        at = remaining + self.leaves
        while at:
            self.open[at] += ranges
            at >>= 1

    def find(self, length: int) -> int | None:
        at = length + self.leaves
        if self.open[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan(counts: dict[int, int], capacity: int) -> list[dict]:
    """Best-fit-decreasing over ``counts`` pieces of each length.

    Each step places the pieces ``first`` to ``last`` - 1 of a length, ``each`` per sequence, into
    the sequences from ``sequence`` on, from token ``used`` on.
    """
    steps, tree, ranges, sequences = [], TightestFit(capacity), defaultdict(list), 0
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        while placed < count:
            remaining = tree.find(length)
            if remaining is None:
                remaining, need = capacity, -(-(count - placed) // (capacity // length))
                start, size = sequences, need
                sequences += need
            else:
                start, size = ranges[remaining].pop()
                tree.add(remaining, -1)
            each = remaining // length
            full, rest = divmod(min(count - placed, size * each), each)
            taken = full * each + rest
            steps.append({"length": length, "first": placed, "last": placed + taken, "each": each,
                          "sequence": start, "used": capacity - remaining})
            placed += taken
            for left, begin, many in ((remaining - each * length, start, full),
                                      (remaining - rest * length, start + full, int(rest > 0)),
                                      (remaining, start + full + (rest > 0), size - full - (rest > 0))):
                if many and left:
                    ranges[left].append((begin, many))
                    tree.add(left, 1)
    return steps


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` (1 to ``capacity``) is the only column it needs.

    The pieces of a sequence leave no gap between them.  The input is read twice: hand in a written
    table.  An empty table stays empty; columns named as the two new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows_per_group = 200_000
    groups = max(1, pieces.count() // rows_per_group)
    numbered = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    sizes = numbered.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    steps = pieces.sparkSession.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(plan(counts, capacity))),
        "array<struct<length: long, first: long, last: long, each: long, sequence: long, used: long>>")).alias("s"))
    steps = steps.select(*[F.col(f"s.{name}").alias(f"_{name}") for name in ("length", "first", "last", "each", "sequence", "used")])
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*pieces.columns)) - 1 + F.col("_before")
    ranked = numbered.join(offsets, ["length", "_group"]).withColumn("_rank", rank)
    place = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(steps), F.expr("length = _length AND _rank >= _first AND _rank < _last"))
            .withColumn("sequence_id", F.expr("_sequence + (_rank - _first) DIV _each"))
            .withColumn("offset", F.col("_used") + place % F.col("_each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024, with a checksum of each piece."""
    pieces = tokenised_pieces(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
    pieces = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(pieces)


def packed_sequences(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024) -> DataFrame:
    """(sequence_id, length, doc_ids, ids) of every training sequence; ``ids`` are little-endian unsigned 16-bit integers."""
    packed = pack(written(tokenised_pieces(docs, tokenizer_dir, capacity, token_bytes=2), "pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["length"]).alias("length"),
        F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
