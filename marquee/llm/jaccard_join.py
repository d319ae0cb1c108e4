"""Exact Jaccard join of documents on word shingles, down to connected groups.

A document's set holds its distinct hashed word shingles.  Two sets link when their intersection
makes up at least ``percent`` of their union, that is, when few enough elements lie in one of them
only.  The join finds all links that matter to the groups, at any size of a group of copies:

1. Equal sets are collapsed by their digest.
2. The hash range is cut into segments, more of them for larger sets, and each segment's subset gets
   one signature.  Linked sets differ in fewer elements than there are segments, so they agree on at
   least one.  Short sets get half as many segments plus the subsets with one element removed, which
   also match where one element differs.
3. Cost-based allocation: a set may leave out as many of its segments as it has more than it needs,
   and leaves out those whose signatures are the most common.  What is common to many unrelated
   documents (a boilerplate passage, an empty segment) thus makes no candidates.
4. Each signature shared by several sets compares them with one pivot, not with each other.  For two
   sets that are not both linked to the pivot, a link means that they share part of their
   *differences* from the pivot; a prefix filter on these differences, the rarest first, finds
   those pairs.
5. Every candidate is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import words
from marquee.llm.common import in_buckets_of, read_table, slices, texts, written
from marquee.llm.components import connected_components

_ROWS_PER_BATCH = 400_000
_SHORT = 3


def _differing(total: int, percent: int) -> int:
    """Most elements in only one of two linked sets whose sizes sum to ``total``."""
    return (100 - percent) * total // (100 + percent)


def _classes(n: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(class, largest sum of sizes in the class, most elements that differ from a partner in it).

    Sizes from one power of two up to the next make one class; pairs on both sides of such a
    border meet in a class of their own.
    """
    k = n.bit_length() - 1
    low, high, largest = 1 << k, 2 << k, n * 100 // percent
    border = lambda b: b + b * 100 // percent
    yield 2 * k, 2 * (high - 1), _differing(n + min(largest, high - 1), percent)
    if largest >= high:
        yield 2 * k + 1, border(high), _differing(n + largest, percent)
    if 100 * (low - 1) >= percent * n:
        yield 2 * k - 1, border(low), _differing(n + low - 1, percent)


def _signatures(tokens: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """(signatures, class, how many of them may be left out) for each class the set belongs to."""
    mixed = words.mix(tokens)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed)))
    for klass, total, differing in _classes(len(tokens), percent):
        if not differing:
            continue  # only an equal set links, and equal sets are one already
        most = _differing(total, percent)
        short = most <= _SHORT
        count = most // 2 + 1 if short else most + 3
        segment = ((tokens >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        bounds = np.searchsorted(segment, np.arange(count + 1, dtype=np.uint64))
        content = sums[bounds[1:]] - sums[bounds[:-1]]
        name = words.mix(np.arange(count, dtype=np.uint64) + np.uint64(klass * 1_000_003 + 1))
        found = words.mix(content + name)
        if short:
            at = segment.astype(np.int64)
            found = np.unique(np.concatenate((found, words.mix(content[at] - mixed + name[at]))))
        yield found, klass, 0 if short else count - differing - 1


def _digest(tokens: np.ndarray) -> int:
    total = np.sum(words.mix(tokens + np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64) + np.uint64(len(tokens))
    return int(words.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _set_rows(size: int):
    def rows(batches):
        for batch in slices(batches):
            sets = [words.text_shingles(t, size) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row_key", "text_key")), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "row_key", "text_key", "n_shingles", "node"])
    return rows


def _signature_rows(size: int, percent: int):
    def rows(batches):
        seen: set[int] = set()  # equal sets of this task send their signatures once
        held: list[tuple[int, np.ndarray, int, int]] = []
        waiting = 0

        def batch():
            lengths = [len(h[1]) for h in held]
            spread = lambda k, kind: pa.array(np.repeat(np.array([h[k] for h in held], kind), lengths))
            return pa.RecordBatch.from_arrays(
                [spread(0, np.int64), pa.array(np.concatenate([h[1].view(np.int64) for h in held])),
                 spread(2, np.int16), spread(3, np.int32)], ["node", "signature", "class", "spare"])

        for part in slices(batches):
            for text in part.column("text").cast(pa.binary()).to_pylist():
                tokens = words.text_shingles(text, size)
                if not len(tokens) or (node := _digest(tokens)) in seen:
                    continue
                seen.add(node)
                for found in _signatures(tokens, percent):
                    held.append((node, *found))
                    waiting += len(found[0])
                if waiting > _ROWS_PER_BATCH:
                    yield batch()
                    held, waiting = [], 0
        if held:
            yield batch()
    return rows


def _token_rows(size: int):
    def rows(batches):
        for batch in slices(batches):
            sets = [words.text_shingles(t, size) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "tokens"])
    return rows


_COMPARED = "a long, b long, linked boolean, size long, differing long, held int, apart array<long>"
#: About so many of a pivot's sets tell which elements are common.
_COMMON = 8


def _compared_rows(percent: int):
    """For each pair: whether it links, its differences, and how many of them the prefix filter needs."""
    more, less = 100 + percent, 100 - percent

    def rows(batches):
        for batch in slices(batches):
            out = []
            for a, b, mine, other in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "a_tokens", "b_tokens"))):
                x, p = np.frombuffer(mine, np.uint64), np.frombuffer(other, np.uint64)
                apart = np.concatenate((np.setdiff1d(x, p, True), np.setdiff1d(p, x, True)))
                n, linked = len(apart), more * len(apart) <= less * (len(x) + len(p))
                if linked:
                    shared = (more * n - less * (len(x) - len(p))) // (2 * more) + 1
                else:
                    shared = -(-(more * n - less * (len(x) + len(p))) // 200)
                out.append((a, b, linked, len(x), n, max(0, n - max(1, shared) + 1), apart.view(np.int64)))
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            columns = zip(*out) if out else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                             ["a", "b", "linked", "size", "differing", "held", "apart"])
    return rows


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    side = lambda s: sets.select(F.col("node").alias(s), F.col("tokens").alias(f"{s}_tokens"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_compared_rows(percent), _COMPARED)


def _shared_differences(compared: DataFrame) -> DataFrame:
    """(a, pivot, place, token) of the differences from a pivot that the prefix filter needs and several sets have.

    The differences from a pivot are ordered so that those that most of its sets have come
    last: what most copies have in common and the pivot lacks then makes no candidates.  A few of the
    sets tell which these are, since any one order for all sets of a pivot finds the same links.  Pivots
    that leave no pair open have no rows.
    """
    undecided = (compared.groupBy("b").agg(F.count("*").alias("sets"), F.count_if(~F.col("linked")).alias("unlinked"))
                 .where("sets > 1 AND unlinked > 0").select("b", "sets"))
    compared = compared.join(undecided, "b")
    some = compared.where(F.pmod(F.xxhash64("a"), F.col("sets")) < _COMMON)
    common = (some.select("b", F.explode("apart").alias("token")).groupBy("b", "token").agg(F.count("*").alias("n"))
              .where("n > 1").groupBy("b").agg(F.array_sort(F.collect_list(F.struct("n", "token")))["token"].alias("common")))
    ordered = F.when(F.col("common").isNull(), F.col("apart")).otherwise(
        F.concat(F.array_except("apart", "common"), F.array_intersect("common", "apart")))
    same = Window.partitionBy("token", "pivot")
    return (compared.join(common, "b", "left")
            .select("a", F.col("b").alias("pivot"), "linked", F.posexplode(F.slice(ordered, F.lit(1), F.col("held"))).alias("place", "token"))
            .select("*", F.count("*").over(same).alias("sets"), F.bool_and("linked").over(same).alias("decided"))
            .where("sets > 1 AND NOT decided").select("a", "pivot", "place", "token"))


def _shared_signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, signature, common) of the signatures that a set keeps and shares with another set."""
    same = Window.partitionBy("signature")
    own = Window.partitionBy("node", "class")
    return (docs.select("text").mapInArrow(_signature_rows(size, percent),
                                           "node long, signature long, class short, spare int")
            .select("*", F.min("node").over(same).alias("least"), F.max("node").over(same).alias("most"),
                    F.count("*").over(same).alias("cost"))
            .where("least < most").drop("least", "most").dropDuplicates(["node", "signature"])
            .select("*", F.row_number().over(own.orderBy(F.desc("cost"), "signature")).alias("rank"),
                    F.count("*").over(own).alias("common"))
            .where("rank > spare").select("node", "signature", "common"))


def _grouped(docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """(doc_id, row_key, text_key, n_shingles, node) of every row: ``node`` is the same for all rows of a group.

    ``docs`` has (doc_id, row_key, text_key, text).  Rows without shingles have no node.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = written(docs.mapInArrow(_set_rows(words_per_shingle),
                                   f"doc_id {kind}, row_key long, text_key long, n_shingles long, node long"), "sets")
    kept = written(_shared_signatures(docs, words_per_shingle, percent), "signatures")

    # the set that shares the most signatures is the most central one
    pivots = kept.groupBy("signature").agg(F.min(F.struct(-F.col("common"), F.col("node"))).alias("pivot"))
    stars = written(kept.join(pivots, "signature").select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))
                    .where("a != b").distinct(), "stars")
    wanted = stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()
    sources = written(sets.join(wanted, "node").groupBy("node").agg(F.min("text_key").alias("text_key")), "sources")
    tokens = written(in_buckets_of(docs.select("text_key", "text"), sources, "text_key")
                     .join(sources.select("text_key").distinct(), "text_key", "left_semi").select("text")
                     .mapInArrow(_token_rows(words_per_shingle), "node long, tokens binary")
                     .join(wanted, "node", "left_semi").dropDuplicates(["node"]), "tokens")
    compared = written(_compared(stars, tokens, percent), "compared")

    shared = written(_shared_differences(compared), "differences")
    entries = shared.join(compared.select("a", F.col("b").alias("pivot"), "linked", "size", "differing"), ["a", "pivot"])
    left, right = entries.where("NOT linked").alias("x"), entries.alias("y")
    # what follows the first shared element bounds how many the differences can share
    sharable = F.least(F.expr("x.differing - x.place"), F.expr("y.differing - y.place"))
    possible = ((100 + percent) * (F.expr("x.differing + y.differing") - 2 * sharable)
                <= (100 - percent) * F.expr("x.size + y.size"))
    others = (left.join(right, F.expr("x.pivot = y.pivot AND x.token = y.token AND x.a != y.a "
                                      "AND (y.linked OR x.a < y.a)") & possible)
              .select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct())
    links = (compared.where("linked").select("a", "b")
             .unionByName(_compared(others, tokens, percent).where("linked").select("a", "b")))
    return sets.join(connected_components(links), "node", "left").select(
        "doc_id", "row_key", "text_key", "n_shingles", F.coalesce("component", "node").alias("node"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key`` (equal for rows of equal id and text) and ``text_key``."""
    return docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "text_key": F.xxhash64("text", F.lit(1))})


def jaccard_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: ``component_id`` is the least id that links reach.

    Words are lower-cased (A-Z) runs without white space.  A text of fewer words than a shingle has
    one shingle, its whole sequence; a null, empty or blank text has none, links with nothing and is
    its own component.  Rows with equal sets are always in one component, repeated rows and ids
    included.  Rows without an id link like all others; a null id never names a component unless all
    ids in it are null.
    """
    docs = texts(docs, id_col, text_col).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    grouped = _grouped(_keyed(docs), words_per_shingle, percent)
    least = grouped.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    return jaccard_groups(read_table(spark, sf_dir, "documents"), words_per_shingle=4, percent=85)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least id.

    Rows are told apart by id and text, so that of two texts with one id only a copy goes; equal rows
    stay once.  Rows without an id stay, but links run through them too.
    """
    keys = ["_row_key", "_text_key"]
    rows = _keyed(texts(docs))
    grouped = written(_grouped(rows, 5, 80).where("doc_id IS NOT NULL").select(
        F.struct("doc_id", "row_key", "text_key").alias("row"), F.coalesce("node", "row_key").alias("node"))
        .groupBy("node", "row").agg(F.count("*").alias("n")), "groups")
    first = grouped.groupBy("node").agg(F.min("row").alias("first"))
    # what goes, and what stays once of several equal rows
    gone = written(grouped.join(first, "node").where("row != first OR n > 1").select(
        F.col("row.row_key").alias(keys[0]), F.col("row.text_key").alias(keys[1]), F.expr("row = first").alias("_once")), "copies")

    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumns({keys[0]: F.xxhash64("doc_id", text), keys[1]: F.xxhash64(text, F.lit(1))})
    touched = in_buckets_of(keyed, gone, keys[0]).join(gone, keys, "left")
    parts = [in_buckets_of(keyed, gone, keys[0], inside=False), touched.where("_once IS NULL"),
             touched.where("_once").dropDuplicates(keys)]
    return reduce(DataFrame.unionByName, [p.select(*docs.columns) for p in parts])
