"""Ranking over a total order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
``rank_rows`` instead sorts with Spark's range-partitioned global sort, tags
rows with their partition and position, and adds each partition's offset,
taken from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_root

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1.. along ``order``, which must be a total order.

    The sorted, id-tagged rows are checkpointed so that ids stay the same
    between counting partitions and numbering rows, also when a task is
    retried.  The offsets table has one row per partition, so broadcasting it
    is bounded by the partition count, not by the data.
    """
    work_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_mid", _POS_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_pid", "_off")), pid == F.col("_pid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _POS_BITS)
    return ranked.withColumn(rank_col, F.col("_off") + local + 1).drop("_mid", "_pid", "_off")


def rank_by_frequency(freq: DataFrame, key: str, count: str = "n", rank_col: str = "rank") -> DataFrame:
    """Rank a frequency table by count descending, ties by key ascending."""
    return rank_rows(freq, [F.col(count).desc(), F.col(key).asc_nulls_first()], rank_col)


def head_and_tail(ranked: DataFrame, k: int = 5, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k tagged 'head' and the last k tagged 'tail' (they may overlap)."""
    last = ranked.agg(F.max(rank_col)).first()[0] or 0
    head = ranked.filter(F.col(rank_col) <= k).withColumn("end", F.lit("head"))
    tail = ranked.filter(F.col(rank_col) > last - k).withColumn("end", F.lit("tail"))
    return head.unionByName(tail)


#: The first ranks, which most users meet, and how many keys each of them is spread over.
_HEAD, _SPREAD = 1024, 32


def join_ranked(df: DataFrame, items: DataFrame, rank_col: str = "rank", user: str = "user_id") -> DataFrame:
    """``df`` joined to ``items`` by rank, where most users of ``df`` have the same few ranks.

    The items of the first ranks are repeated, so that their users are dealt over several join keys.
    """
    first = F.col(rank_col) <= _HEAD
    copies = F.when(first, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    spread = df.withColumn("_spread", F.when(first, F.pmod(F.xxhash64(user), F.lit(_SPREAD)).cast("int")).otherwise(0))
    return spread.join(items.withColumn("_spread", F.explode(copies)), [rank_col, "_spread"]).drop("_spread")


def reach_of_unseen(seen: DataFrame, users: DataFrame, k: int, n: int, user: str = "user_id", rank_col: str = "rank") -> DataFrame:
    """Per user, the rank (``reach``) of the ``k``-th item that the user has not seen; ``n`` if there are fewer.

    ``seen`` holds (user, rank) of the seen items, each once, among ``n`` ranked ones.  The i-th seen item
    lies before the k-th unseen one when fewer than ``k`` unseen ones come before it.  No user meets
    more items than it has seen.
    """
    order = F.row_number().over(Window.partitionBy(user).orderBy(rank_col))
    passed = (seen.select(user, rank_col, order.alias("_i")).where(F.col(rank_col) - F.col("_i") < k)
              .groupBy(user).agg(F.count(F.lit(1)).alias("_passed")))
    return users.join(passed, user, "left").withColumn(
        "reach", F.least(F.coalesce("_passed", F.lit(0)) + k, F.lit(n)).cast("bigint")).drop("_passed")


def end_of_ties(ranked: DataFrame, value: str, slack: float, rank_col: str = "rank", run: int = 4096) -> DataFrame:
    """(rank, end) of every item: ``end`` is the last rank whose ``value`` is tied to it, directly or through others.

    Neighbours in the ranking (by ``value``, descending) are tied when they differ by ``slack`` at most.
    The next break is looked up within runs of ranks; only a row per run is ordered as a whole.
    """
    after = ranked.select((F.col(rank_col) - 1).alias(rank_col), F.col(value).alias("_next"))
    parted = F.col("_next").isNull() | (F.col(value) - F.col("_next") > slack)
    breaks = ranked.join(after, rank_col, "left").select(
        rank_col, F.when(parted, F.col(rank_col)).alias("_break"), F.expr(f"{rank_col} DIV {run}").alias("_run"))
    later = (breaks.groupBy("_run").agg(F.min("_break").alias("_first")).withColumn(
        "_later", F.min("_first").over(Window.orderBy(F.desc("_run")).rowsBetween(Window.unboundedPreceding, -1))))
    within = F.min("_break").over(Window.partitionBy("_run").orderBy(F.desc(rank_col)))
    return breaks.withColumn("_within", within).join(later, "_run").select(rank_col, F.coalesce("_within", "_later").alias("end"))
