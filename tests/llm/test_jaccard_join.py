import random
import re

from marquee.llm.jaccard_join import _COMPARED, _shared_differences, jaccard_groups, without_near_copies


def _set(text, k):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def _expected(rows, k, percent):
    sets = [_set(t, k) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[top(i)] = min(d, least.get(top(i), d))
    return sorted((d, len(sets[i]), least[top(i)]) for i, (d, _) in enumerate(rows))


def _edited_groups(seed):
    """Groups of texts with a few words replaced each, of many lengths: pairs on both sides of the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for length in (3, 7, 9, 12, 16, 20, 33, 60, 64, 130, 250, 700):
        base = [word() for _ in range(length)]
        for _ in range(24):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + length // 30)):
                copy[rng.randrange(length)] = word()
            if rng.random() < 0.3:
                copy = copy[:length - rng.randrange(1 + length // 10)]
            rows.append((rng.randrange(10**9), " ".join(copy)))
    shared = [word() for _ in range(40)]
    rows += [(rng.randrange(10**9), " ".join(shared + [word() for _ in range(60)])) for _ in range(40)]
    return rows


def test_groups_equal_those_of_all_pairs(spark):
    rows = _edited_groups(5) + [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (5, "one"), (6, "ONE two")]
    for k, percent in ((4, 85), (5, 80)):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = sorted(map(tuple, jaccard_groups(docs, k, percent).collect()))
        assert got == _expected(rows, k, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "x"), (2, text + " more", "y"), (2, text + " more", "y"), (None, text, "z"), (9, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    got = without_near_copies(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted(
        spark.createDataFrame([rows[1], rows[3], rows[4]], docs.schema).collect(), key=str)
    assert without_near_copies(docs.limit(0)).count() == 0


def test_copies_are_told_by_row_and_linked_through_rows_without_id(spark):
    word = [f"w{i}" for i in range(60)]
    text = lambda start: " ".join(word[start:start + 50])
    other = " ".join(f"v{i}" for i in range(50))
    rows = [(1, text(0)), (2, text(3)), (2, other), (None, text(5)), (4, text(10)), (4, text(10)), (6, ""), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.component_id) for r in jaccard_groups(docs.where("doc_id IS NULL OR doc_id != 2")).collect()}
    assert groups == {(1, 1), (None, 1), (4, 1), (6, 6)}
    assert sorted(without_near_copies(docs).collect(), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_what_most_copies_share_makes_no_candidates(spark):
    # every set has elements 1 and 2 that the pivot lacks, and three of its own
    sets = [(k, 0, False, 50, 5, 3, [1, 2, *range(10 * k, 10 * k + 3)]) for k in range(1, 101)]
    settled = [(200, 300, True, 50, 2, 2, [1, 2]), (201, 300, True, 50, 2, 2, [1, 2])]
    also = [(500, 0, True, 50, 5, 3, [2, 10, 2000, 1, 2001])]
    got = _shared_differences(spark.createDataFrame(sets + settled + also, _COMPARED)).collect()
    assert sorted((r["a"], r["pivot"], r["place"], r["token"]) for r in got) == [(1, 0, 0, 10), (500, 0, 0, 10)]
