"""How far the sources of each language differ in their words.

Every source gets a smoothed share of each word of its language, in billionths and in whole numbers,
so that results are the same at any partitioning.  Two kinds of rows come of it: the chi-square
distance of each source from each other one, and the words that a source uses more than its language.

Only words that occur in a source take up a row.  What the absent ones add to a distance follows from
their number, since all of them have the same share.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import read_table, slices, written

#: Letters A-Z as a-z; other ASCII characters than letters as blanks.  Bytes from 128 on belong to words.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_SCALE = 1_000_000_000
#: (Group, term) pairs that a task counts at a time, and about how many it compares at a time.
_HELD, _COMPARED = 800_000, 200_000
_DOC = 1 << 40


def _term_rows(batches):
    """(lang, source, term, n, docs) of a task's documents, and one row without a term for each group."""
    counts = defaultdict(dict)  # of each group and term: occurrences, plus _DOC for each document

    def summed():
        for (lang, source), words in counts.items():
            size = len(words) + 1
            sums = np.fromiter(words.values(), np.int64, len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array([None, *words], pa.binary()),
                 pa.array(np.append(0, sums % _DOC)), pa.array(np.append(0, sums // _DOC))], ["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in slices(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            group = counts[lang, source]
            known = group.get
            for term, n in Counter(text.translate(_TERMS).split()).items():
                group[term] = known(term, 0) + n + _DOC
        if sum(map(len, counts.values())) > _HELD:
            yield from summed()
    yield from summed()


def _distance(p, q):
    return (p - q) * (p - q) // q


def _compared(top: int):
    """Distances between all sources of a language over one share of its terms, and each source's ``top`` terms of those.

    The distance over all terms is that with the other source's share of an absent word, plus what changes
    where the other source has the word.
    """
    def rows(rows: pd.DataFrame) -> pd.DataFrame:
        groups, entries = rows[rows["term"].isna()].sort_values("source"), rows[rows["term"].notna()]
        names, absent = groups["source"].to_numpy(), groups["share"].to_numpy(np.int64)
        owner = np.searchsorted(names, entries["source"].to_numpy())
        order = np.argsort(owner, kind="stable")
        owner, share, usual = owner[order], *(entries[c].to_numpy(np.int64)[order] for c in ("share", "usual"))
        term, terms = pd.factorize(entries["term"])
        term = term[order]
        excess = np.where(share > usual, _distance(share, usual), -1)
        bounds = np.searchsorted(owner, np.arange(len(names) + 1))
        out = []
        for k, name in enumerate(names):
            own = slice(bounds[k], bounds[k + 1])
            mine = np.full(len(terms), absent[k])
            mine[term[own]] = share[own]
            values, times = np.unique(mine, return_counts=True)
            base = _distance(values[None, :], absent[:, None]) @ times
            change = np.append(0, np.cumsum(_distance(mine[term], share) - _distance(mine[term], absent[owner])))
            out.append(pd.DataFrame({"source": name, "part": "pair", "item": names,
                                     "value": base + change[bounds[1:]] - change[bounds[:-1]]}).drop(index=k))
            values = excess[own]
            least = np.partition(values, -top)[-top] if len(values) > top else 0
            best = np.flatnonzero(values >= max(least, 0))
            best = sorted(zip(-values[best], terms[term[own][best]]))[:top]
            out.append(pd.DataFrame({"source": name, "part": "term", "item": [t.decode("utf-8", "replace") for _, t in best],
                                     "value": [-v for v, _ in best]}))
        return pd.concat(out).assign(lang=rows["lang"].iloc[0])
    return rows


def _share(n: str, total: str, terms: str):
    """1 + floor(10**9 * (n + 1) / (total + terms)), exactly; 1 without terms."""
    return F.expr(f"CASE WHEN {terms} = 0 THEN 1L ELSE 1 + CAST({_SCALE} AS DECIMAL(10, 0)) * CAST({n} + 1 AS DECIMAL(20, 0)) "
                  f"DIV CAST({total} + {terms} AS DECIMAL(20, 0)) END")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language.

    Part ``pair`` compares a source with each other one of its language, part ``term`` names its ``top``
    most excessive words.  A language's words are those in at least ``least_docs`` of its documents.  A null
    ``lang``, ``source`` or ``text`` counts as an empty one; a language without words gives distances of 0.
    Repeated rows count as often as they occur, and other columns are not read.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    same = Window.partitionBy("term", "lang")
    counted = written(
        docs.select(*columns, text).mapInArrow(_term_rows, "lang string, source string, term binary, n long, docs long")
        .repartition("term", "lang")  # one shuffle, of rows that each task has summed
        .groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"lang_docs": F.sum("docs").over(same), "lang_n": F.sum("n").over(same),
                      "first": F.min("source").over(same)})
        .where(F.col("term").isNull() | (F.col("lang_docs") >= least_docs)), "terms")

    languages = counted.groupBy("lang").agg(
        F.count_if(F.col("term").isNotNull() & (F.col("source") == F.col("first"))).alias("terms"),
        F.sum("n").alias("lang_total"), F.count("term").alias("entries"))
    groups = written(counted.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang")
                     .withColumns({"absent": _share("0", "total", "terms"), "blocks": F.expr(f"1 + entries DIV {_COMPARED}")}),
                     "groups")
    entries = (counted.where("term IS NOT NULL").join(groups, ["lang", "source"])
               .withColumns({"share": _share("n", "total", "terms"), "usual": _share("lang_n", "lang_total", "terms")}))

    blocks = entries.select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", "share", "usual").unionByName(
        groups.select("lang", F.expr("explode(sequence(0L, blocks - 1))").alias("block"), "source",
                      F.lit(None).cast("binary").alias("term"), F.col("absent").alias("share"), F.lit(0).cast("long").alias("usual")))
    return (blocks.groupBy("lang", "block")
            .applyInPandas(_compared(top), "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def audited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the words that set each apart."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
