"""Merkle manifest of a document table: one digest for the whole, and a proof for each document.

The documents of a group (a source) form one tree, and the trees' roots form another.  Every 16
consecutive nodes make one node of the next level.  Trees of any size are built and read in
*superblocks* of three levels: a task reduces at most 4,096 nodes to one, whose digest goes to the next
superblock.  On the way back each superblock meets the proof of its own node and hands longer ones to
the nodes in it, until every document has the proof up to the root.

A proof lists, for each level, the digests of the run that the node lies in, with ``*`` in its own place
and ``/`` at the end.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import written
from marquee.operators.ranking import rank_rows

FAN = 16
_LEVELS = 3
_BLOCK = FAN ** _LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(node: str, proof: str) -> str:
    """The root that ``node`` and the siblings in ``proof`` lead to."""
    for run in proof.split("/")[:-1]:
        node = digest(run.replace("*", node))
    return node


def field(value: Column) -> Column:
    """A value with its length in bytes before it, ``-`` for null: no two rows read the same."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(columns) -> Column:
    return F.sha2(F.concat(*[field(c if isinstance(c, Column) else F.col(c)) for c in columns]), 256)


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of one superblock in a tree of ``size`` nodes, from ``nodes`` up to the last one."""
    levels = [nodes]
    while size > 1 and len(levels) <= _LEVELS:
        nodes = [digest("".join(nodes[k:k + FAN])) for k in range(0, len(nodes), FAN)]
        levels.append(nodes)
        size = -(-size // FAN)
    return levels


def _reduced(rows: pd.DataFrame) -> pd.DataFrame:
    """The one node that a superblock becomes."""
    rows = rows.sort_values("place")
    size = int(rows["size"].iloc[0])
    return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "place": [rows["place"].iloc[0] // _BLOCK], "size": [-(-size // _BLOCK)],
                         "node": [_levels(rows["node"].tolist(), size)[-1][0]]})


def _exchanged(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a superblock with their proofs, given the proof of the superblock's own node."""
    nodes = nodes.sort_values("place")
    levels = _levels(nodes["node"].tolist(), int(nodes["size"].iloc[0]))
    proofs = [outer["proof"].iloc[0]]
    for level in reversed(levels[:-1]):
        longer = []
        for k in range(len(level)):
            start = k // FAN * FAN
            longer.append("".join(level[start:k] + ["*"] + level[k + 1:start + FAN]) + "/" + proofs[k // FAN])
        proofs = longer
    return nodes.assign(proof=proofs, top=outer["top"].iloc[0])


def _verified(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = _exchanged(nodes, outer)
    return nodes.assign(folded_root=[folded(*pair) for pair in zip(nodes["received"], nodes["proof"])])


class _Trees:
    """Trees over ``nodes`` (tree, node and other columns), which lie in the order of ``order``."""

    def __init__(self, nodes: DataFrame, order: list[Column]):
        ranked = rank_rows(nodes, order, "place")
        trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size"))
        placed = ranked.join(trees, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first")
        self.tiers = [written(placed, "nodes")]
        largest = self.tiers[0].agg(F.max("size")).first()[0] or 1
        while len(self.tiers) == 1 or largest > 1:
            self.tiers.append(written(self._blocks(self.tiers[-1].select("tree", "place", "size", "node")).applyInPandas(
                _reduced, "tree string, place long, size long, node string"), "nodes"))
            largest = -(-largest // _BLOCK)

    @staticmethod
    def _blocks(nodes: DataFrame, in_block: int = _BLOCK):
        return nodes.groupBy("tree", F.expr(f"place DIV {in_block}").alias("block"))

    def tops(self) -> DataFrame:
        """(tree, node): the last node of each tree."""
        return self.tiers[-1].select("tree", "node")

    def proofs(self, tops: DataFrame, exchange=_exchanged, added: str = "") -> DataFrame:
        """The nodes with their ``proof`` and ``top``, given those of the trees' last nodes."""
        outer = self.tiers[-1].select("tree", "place").join(tops, "tree")
        for tier in reversed(self.tiers[:-1]):
            last = tier is self.tiers[0]
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tier.schema)
            outer = self._blocks(tier).cogroup(self._blocks(outer.select("tree", "place", "proof", "top"), 1)).applyInPandas(
                exchange if last else _exchanged, f"{columns}, proof string, top string{added if last else ''}")
        return outer


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, received: dict[str, str] | None = None,
             id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) of every row of ``docs``.

    A leaf is the digest of a row's ``columns``.  Leaves lie by group and id, null first, and equal ids
    by their digest.  ``received`` names, for some of the columns, other columns with the values to check:
    ``folded_root`` is what those and the proof lead to, and ``verified`` tells whether that is the root.
    Without it, the rows themselves are checked.  A table without rows has no root and gives no row.
    """
    received = received or {}
    group = F.col(group_col)
    leaves = docs.select(field(group).alias("tree"), group.cast("string").alias("group"), F.col(id_col).alias("id"),
                         row_digest(columns).alias("node"), row_digest([received.get(c, c) for c in columns]).alias("received"))
    kind = leaves.schema["id"].dataType
    # pandas has no whole numbers with nulls; only the order needs them as such
    groups = _Trees(leaves.withColumn("key", F.col("id").cast("string")),
                    [F.asc_nulls_first("group"), F.asc_nulls_first("id"), F.asc("node"), F.asc("received")])
    groups.tiers[0] = groups.tiers[0].drop("id", "group")

    names = groups.tops().withColumn("group", F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)")))
    whole = _Trees(names.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "group", "node"), [F.asc_nulls_first("group")])
    whole.tiers[0] = whole.tiers[0].drop("group")
    root = whole.tops().withColumnsRenamed({"node": "top"}).withColumn("proof", F.lit(""))
    tops = whole.proofs(root).select(F.col("name").alias("tree"), "proof", F.concat("node", "top").alias("top"))
    subroot, top = F.substring("top", 1, 64), F.substring("top", 65, 64)
    return groups.proofs(written(tops, "groups"), _verified, ", folded_root string").select(
        F.col("key").cast(kind).alias("doc_id"), F.col("node").alias("leaf"), subroot.alias("subroot"), top.alias("root"),
        "proof", "folded_root", (F.col("folded_root") == top).alias("verified"))
