import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import divergence


def expected(rows, least_docs=3, top=200):
    """The same figures term by term and pair by pair."""
    find = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    docs, count = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = find(text)
        docs[lang or ""].update(set(words))
        count[lang or "", source or ""].update(words)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (name, s), c in count.items() if name == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        usual, each = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in each.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), s.encode()) for s, q in each.items() if s != source]
            terms = [(-far(p[t], usual[t]), t.encode()) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("compared", [200_000, 40])
def test_divergence_equals_the_plain_sums(spark, monkeypatch, compared):
    monkeypatch.setattr(divergence, "_COMPARED", compared)
    rng = random.Random(3)
    words = ["Ab", "ab", "éA", "É", "x1y", "中文", "zz\x85q", "it's"] + ["".join(rng.choices("abc", k=3)) for _ in range(60)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(words[k % 30:], k=rng.randint(0, 40))))
            for k in range(120)]
    rows += [("xx", "only", "rare words"), ("xx", "other", None), ("yy", "alone", "one two"), ("en", "silent", "... 12"), ("en", "a", "")]
    rows += [("en", "big", "Ab ab zz")] * 60  # one source with a third of the rows
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "lang string, source string, text string, n int, term string").repartition(5)
    got = divergence.source_divergence(docs, top=20).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, top=20)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
