import random
from hashlib import sha256

import pytest

from marquee.llm import manifest as mf

H = lambda text: sha256(text.encode()).hexdigest()
COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, now string, tree string, place int"


def tree(nodes):
    """(root, for each node the siblings on its way up) of one list of digests."""
    where, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for i, at in enumerate(where):
            proofs[i] += "".join(runs[at // 16][:at % 16] + runs[at // 16][at % 16 + 1:])
        nodes, where = [H("".join(r)) for r in runs], [at // 16 for at in where]
    return nodes[0], proofs


def expected(rows):
    encode = lambda *values: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((-1 if row[0] is None else row[0], H(encode(*row[:5])), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[:2])]) for g in order]
    root, outer = tree([t[0] for t in trees])
    return sorted((doc_id, leaf, subroot, root, proof + beyond, row[4] == row[5])
                  for g, (subroot, proofs), beyond in zip(order, trees, outer)
                  for (doc_id, leaf, row), proof in zip(sorted(groups[g], key=lambda x: x[:2]), proofs))


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], COLUMNS).repartition(4)
    got = mf.manifest(docs, received={"text": "now"}).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof.translate({42: None, 47: None}), r.verified)
                  for r in got) == expected(rows)
    assert all(mf.folded(r.leaf, r.proof) == r.root for r in got)


def row(i, source, text, now=None):
    return i, source, "en", len(text or ""), text, text if now is None else now


@pytest.mark.parametrize("sizes", [[1], [1, 1, 2], [16, 17, 1], [300, 5], [4096, 4097], [1] * 40])
def test_manifest_of_trees_of_many_sizes(spark, sizes):
    rng = random.Random(len(sizes))
    ids = rng.sample(range(10**6), sum(sizes))
    rows = [row(ids.pop(), f"s{k}é", f"Text {k}") for k, n in enumerate(sizes) for _ in range(n)]
    check(spark, [r if r[0] % 7 else (*r[:5], "changed") for r in rows])


def test_manifest_of_odd_rows(spark):
    rows = [row(1, None, "a"), row(2**60 + 1, None, None), row(None, "", ""), row(None, "b", "x"), row(5, "b", "x"), row(5, "b", "x"),
            row(5, "b", "y", "z"), row(6, "-", "x" * 100_000), row(7, "b", "ü:-")]
    check(spark, rows)
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], COLUMNS)
    assert mf.manifest(docs.limit(0)).count() == 0
    assert all(r.verified for r in mf.manifest(docs).collect())
