"""Seeded, exact, stratified hold-out splits and the cold-start repair.

The hold-out takes exactly ``ceil(n * p)`` rows from each rating stratum,
those with the least salted content hash, so the same salt gives the same
split at any partitioning.  Identical rows are told apart by a copy number
that is part of the hash, so each copy is drawn on its own.  No stratum is
ever ranked in one task:

1. Counting rows per (stratum, bucket), where the bucket is the top 16 bits
   of the hash, gives a summary of fixed size, whose prefix sums name the
   bucket that holds each stratum's last held row.
2. Only that bucket's hashes, 1/65,536 of the stratum, are ordered to find
   the hash of the last held row.
3. A comparison with that hash flags every row, without moving any.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_root

_CHUNK = 1 << 20      # copies of a row that one task regenerates, at most
_BUCKET_SHIFT = 48    # keeps the top 16 bits of a hash


def quartile_breaks(df: DataFrame, value: str = "rating") -> list[float]:
    """Strata breaks: minimum, then distinct 25/50/75th percentiles above it.

    ``percentile`` interpolates linearly between order statistics and keeps a
    map of distinct values to counts, so its state is bounded by the number
    of distinct values (ten for star ratings).
    """
    row = df.agg(F.min(value).alias("q0"), F.percentile(value, [0.25, 0.5, 0.75]).alias("q")).first()
    q0 = row["q0"]
    if q0 is None:
        return []
    return [q0] + sorted({q for q in row["q"] if q > q0})


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """1 for the lowest right-closed bin (which also holds the minimum), then 2, 3, 4; null without a value."""
    s = F.lit(1)
    for q in breaks[1:]:
        s = s + (value > F.lit(q)).cast("int")
    return F.when(value.isNotNull(), s.cast("int"))


def number_copies(df: DataFrame, copy_col: str = "copy") -> DataFrame:
    """The rows of ``df`` with ``copy_col`` counting the copies of each distinct row from 1.

    Copies are counted with map-side combine and regenerated from their
    number, a large group in chunks over many tasks, so no group is ever
    collected in one place.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    few = (groups.filter(F.col("_m") <= _CHUNK)
           .select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_m"))).alias(copy_col)))
    first = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_m"), F.lit(_CHUNK).cast("bigint")))
    many = (groups.filter(F.col("_m") > _CHUNK).select("*", first.alias("_first")).repartition(*cols, "_first")
            .select(*cols, F.explode(F.sequence("_first", F.least(F.col("_m"), F.col("_first") + (_CHUNK - 1))))
                    .alias(copy_col)))
    return few.unionByName(many)


def stratified_holdout(df: DataFrame, salt: str, fraction: tuple[int, int] = (1, 10), value: str = "rating",
                       breaks: list[float] | None = None, held_col: str = "held",
                       key_cols: list[str] | None = None, copy_col: str | None = None) -> DataFrame:
    """Flag exactly ``ceil(n * num / den)`` rows of each stratum as held.

    ``df`` keeps all its rows and columns and gains ``held_col``.  Strata come
    from ``quartile_breaks`` unless ``breaks`` is given; rows without a value
    are in none and stay.  The random order is a salted hash of ``key_cols``
    (all columns by default; pass the columns that determine the others) and
    of ``copy_col``.  Without a ``copy_col`` from ``number_copies``, the copies
    are numbered here.
    """
    if copy_col is None:
        work_root(df.sparkSession)
        numbered = number_copies(df, "_copy").checkpoint(eager=True)
        return stratified_holdout(numbered, salt, fraction, value, breaks, held_col, key_cols or df.columns,
                                  "_copy").drop("_copy")
    if breaks is None:
        breaks = quartile_breaks(df, value)
    order_cols = [*(key_cols or df.columns), copy_col]
    return df.withColumn(held_col, is_held(last_held(df, salt, fraction, value, breaks, order_cols), salt, value, breaks, order_cols))


def _random_order(salt: str, cols: list[str]) -> dict[str, Column]:
    """A salted content hash, and a second one that settles equal first ones."""
    content = [F.col(c) for c in dict.fromkeys(cols)]
    return {"_h": F.xxhash64(F.lit(salt), *content), "_tie": F.xxhash64(F.lit(salt + "/tie"), *content)}


def last_held(df: DataFrame, salt: str, fraction: tuple[int, int], value: str, breaks: list[float],
              order_cols: list[str]) -> list[list[int]]:
    """Per stratum: its number and the two hashes of its last held row."""
    num, den = fraction
    tagged = df.withColumns({"_stratum": stratum_of(F.col(value), breaks), **_random_order(salt, order_cols)}).filter(
        "_stratum IS NOT NULL")
    bucket = F.shiftright("_h", _BUCKET_SHIFT)

    stratum = Window.partitionBy("_stratum")
    up_to = stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sizes = (tagged.groupBy("_stratum", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_c"))
             .withColumns({"_n": F.sum("_c").over(stratum), "_cum": F.sum("_c").over(up_to)})
             .withColumn("_target", F.expr(f"(_n * {num} + {den - 1}) DIV {den}")))
    bounds = sizes.filter("_cum - _c < _target AND _target <= _cum").selectExpr(
        "_stratum", "_bucket", "_target - (_cum - _c) AS _need").collect()
    if not bounds:
        return []

    at_bound = reduce(or_, [(F.col("_stratum") == s) & (bucket == b) for s, b, _ in bounds])
    is_last = reduce(or_, [(F.col("_stratum") == s) & (F.col("_rank") == need) for s, _, need in bounds])
    last = (tagged.filter(at_bound).select("_stratum", "_h", "_tie")
            .withColumn("_rank", F.row_number().over(stratum.orderBy("_h", "_tie"))).filter(is_last))
    return [list(r) for r in last.select("_stratum", "_h", "_tie").collect()]


def is_held(last: list[list[int]], salt: str, value: str, breaks: list[float], order_cols: list[str]) -> Column:
    """Whether a row comes no later than the last held row of its stratum (``last_held``)."""
    hashes = F.struct(*[column.alias(name) for name, column in _random_order(salt, order_cols).items()])
    found = {stratum: F.struct(F.lit(h).cast("long").alias("_h"), F.lit(tie).cast("long").alias("_tie")) for stratum, h, tie in last}
    # by stratum, from 0; looked up, as a condition per stratum would make the generated code too long to be compiled
    bounds = F.array(*[found.get(i, F.lit(None)) for i in range(max(found, default=0) + 1)])
    return F.coalesce(hashes <= F.get(bounds, stratum_of(F.col(value), breaks)), F.lit(False)) if found else F.lit(False)


def repair_cold_start(flagged: DataFrame, keys: tuple[str, ...] = ("movie_id", "user_id"), held_col: str = "held",
                      labels: tuple[str, str] = ("train", "test"), split_col: str = "split") -> DataFrame:
    """Label rows ``labels[0]`` (kept) or ``labels[1]`` (held and all keys known).

    A held row keeps its held label only if each of its keys, separately,
    occurs among the kept rows as they were before any move; otherwise it
    moves back.  One pass: a moved row does not make other rows known.  The
    known-key tables are distinct keys (shuffled with map-side dedup) and are
    joined to the held rows only.
    """
    kept = flagged.filter(~F.col(held_col)).drop(held_col)
    return kept.withColumn(split_col, F.lit(labels[0])).unionByName(
        repaired_rows(flagged, keys, held_col, labels, split_col))


def repaired_rows(flagged: DataFrame, keys: tuple[str, ...] = ("movie_id", "user_id"), held_col: str = "held",
                  labels: tuple[str, str] = ("train", "test"), split_col: str = "split") -> DataFrame:
    """The held rows alone, labelled as by ``repair_cold_start``."""
    kept = flagged.filter(~F.col(held_col)).drop(held_col)
    held = flagged.filter(F.col(held_col)).drop(held_col)
    known = F.lit(True)
    for i, k in enumerate(keys):
        seen = kept.select(k).distinct().withColumn(f"_known{i}", F.lit(True))
        held = held.join(seen, k, "left")
        known = known & F.coalesce(F.col(f"_known{i}"), F.lit(False))
    return held.select(*kept.columns, F.when(known, F.lit(labels[1])).otherwise(F.lit(labels[0])).alias(split_col))
