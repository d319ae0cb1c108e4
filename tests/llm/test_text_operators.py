import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from marquee.llm import fingerprints, licences, line_dedup, mixing, quality, quality_rules, suffix_dedup, toxicity
from marquee.llm.common import held_out

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n, rng=RNG):
    return " ".join(rng.choices(WORDS, k=n))


def test_fingerprints_measure_shared_bytes():
    text = prose(800).encode()
    same = fingerprints.fingerprint(text)
    assert same == fingerprints.fingerprint(text.upper())
    near = lambda other: fingerprints.likeness(same, fingerprints.fingerprint(other))
    assert near(text) == 1 and near(b"") == 0 and near(prose(800).encode()) < 0.02
    assert near(b"a few words put in front " + text) > 0.95
    assert 0.4 < near(text[:len(text) // 2] + prose(400).encode()) < 0.6
    assert fingerprints.likeness("", "") == 1
    assert fingerprints.fingerprint(b"ab" * 5000)


def test_fingerprints_measure_containment_and_replace_columns(spark):
    words = partial(prose, rng=random.Random(9))
    short = words(300)
    rows = [(1, short, words(4000) + " " + short, "old"), (2, None, "", "old"), (3, short, None, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint string")
    measured = {"near": {"near": ("fingerprint", "b")}, "contained": {"within": ("fingerprint", "b")}}
    got = fingerprints.with_fingerprints(docs, {"text": "fingerprint", "other": "b"}, **measured)
    assert got.columns == ["doc_id", "fingerprint", "b", "near", "within"]
    one, two, three = sorted(got.collect())
    assert one.near < 0.2 and one.within > 0.8 and (two.near, two.within, three.within) == (1, 1, 0)
    assert fingerprints.with_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0


def test_without_trusted_texts_no_document_goes_for_its_score(spark):
    words = partial(prose, rng=random.Random(10))
    docs = spark.createDataFrame([(i, words(40)) for i in range(5)], "doc_id long, text string")
    ratios = quality_rules.log_ratios(docs, docs.select("doc_id").limit(0))
    assert all(r.kept != r.base_failed for r in quality_rules.quality_verdicts(docs, ratios).collect())


def test_repeated_lines_go_but_first_occurrences_stay(spark):
    a, b, c, d, e = "one two", "three", "four five", "six", "seven"
    rows = [(1, "\n".join([a, b, c, d]), "x"), (2, "\n".join([e, a, b, c, d, e]), "y"), (3, "\n".join([a, b]), None),
            (4, "\n".join(["r"] * 6), "z"), (None, "\n".join([e, b, c, d]), "n"), (5, None, "n"), (6, "", "n"), (7, "\n\n\n\n", "b"),
            (8, "\n\n\n\n", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    got = {(r.doc_id, r.removed): r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    # a null id sorts first, so that its passage is the first occurrence
    assert got[None, "n"] == rows[4][1]
    assert got[1, "x"] == a and got[2, "y"] == f"{e}\n{e}"
    assert got[3, None] == rows[2][1] and got[4, "z"] == "r\nr\nr"
    assert got[5, "n"] is None and got[6, "n"] == "" and got[8, "b"] == "\n\n\n\n"
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def _figures(text):
    found = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    runs = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {k for i in range(len(found) - 4) if runs[tuple(found[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if line.strip()]
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark):
    texts = ["", " \n ", "a b", prose(300), "x # y$ z\nx # y$ z\n\nq" * 3, " ".join(WORDS[:7] * 5), "é\tü " * 40, prose(50) + "\n" + prose(9)]
    texts += ["\n".join(prose(RNG.randint(1, 9)) for _ in range(9)) + " " + " ".join(WORDS[:6] * RNG.randint(1, 3)) for _ in range(30)]
    junk = ["".join(RNG.choices("QXZ", k=5)) + " " + prose(1) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, " ".join(junk))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(len(texts))], "doc_id long")
    ratios = quality_rules.log_ratios(docs, good)
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, ratios).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _figures(text or ""), text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.score >= quality_rules.THRESHOLD)
    assert got[3].kept and not got[901].kept


def test_shared_passages_are_found_and_others_left_alone(spark):
    passage, shorter = prose(60), prose(40)
    rows = [(i, f"{prose(70)} {passage if i % 2 else shorter} {prose(RNG.randint(0, 80))}") for i in range(20)]
    rows += [(100, None), (101, ""), (102, passage.upper()), (102, passage.upper()), (None, prose(90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = suffix_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {102, *range(1, 20, 2)} and len(got) == 11
    text = dict(rows)
    for r in got:
        assert " ".join(text[r.doc_id].lower().split()[r["first"]:r["last"]]) == passage
        assert set(r.other_doc_ids) - {r.doc_id}
    assert suffix_dedup.repeated_passages(docs.limit(0)).count() == 0


def _words_shared(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {(r.doc_id, r["first"], r["last"]) for r in suffix_dedup.repeated_passages(docs).collect()}


def test_every_occurrence_of_a_shared_passage_is_found(spark):
    words = partial(prose, rng=random.Random(5))
    passage = words(60)
    several = " ".join(f"{words(70)} {passage} a{k}" for k in range(3))
    assert _words_shared(spark, [several, f"{words(80)} {passage} b"]) == {
        (0, 70, 130), (0, 201, 261), (0, 332, 392), (1, 80, 140)}


def test_a_common_phrase_does_not_hide_a_longer_shared_passage(spark):
    words = partial(prose, rng=random.Random(6))
    phrase = words(30)
    many = [f"{words(60)} {phrase} {word} {words(60)}" for word in WORDS]
    pairs = [f"{words(50)} x{k} {left} {phrase} {end}" for k, left in enumerate(words(21) for _ in range(12)) for end in ("a", "z")]
    assert _words_shared(spark, pairs + many) == {(i, 50, 102) for i in range(24)}


def test_licence_notices_are_named_and_other_lines_are_not(spark):
    rows = [(i, prose(20) + "\nthe license of " + prose(5)) for i in range(300)]
    rows += [(1000, prose(9) + "\nReleased under the MIT License."), (1001, "Licensed under CC BY-NC 4.0.\n" + prose(4)),
             (1002, "This work is licensed under the GNU General Public License, version 3."), (1003, None), (None, "All rights reserved.")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.line_no, r.family, r.confirmed) for r in got) == [
        (0, 0, "reserved", True), (1000, 1, "mit", True), (1001, 0, "cc-by-nc", True), (1002, 0, "gpl", True)]


def test_paragraphs_join_the_lines_of_a_sentence(spark):
    rows = [(1, "One two\nthree four.\nfive\n\nsix\n  seven,\neight\nNine"), (2, ""), (3, "\n\n"), (3, "a\nb"), (None, "É\né\nx:\ny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.line_no, r.line) for r in licences.text_paragraphs(docs).collect())
    assert got == [(0, 0, "É é x:"), (0, 3, "y"), (1, 0, "One two three four."), (1, 2, "five"),
                   (1, 4, "six   seven, eight"), (1, 7, "Nine"), (3, 0, "a b")]


def test_a_wrapped_licence_notice_is_one_paragraph(spark):
    notice = ("Permission is hereby granted, free of\ncharge, to any person obtaining a copy\nof this software and associated\n"
              "documentation files.")
    rows = [(i, prose(20)) for i in range(300)] + [(1000, f"{prose(9)}.\n{notice}\n{prose(9)}")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.line_no, r.line, r.family, r.confirmed) for r in got] == [(1000, 1, notice.replace("\n", " "), "mit", True)]
    assert licences.licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixing_meets_its_targets(spark, least):
    word = {"aa": "abab baba aabb", "zz": "zyzy yzyz zzyy"}
    rows = [(i, " ".join([word["aa" if i % 5 else "zz"]] * RNG.randint(1, 30)), "aa" if i % 5 else "zz") for i in range(200)]
    docs = spark.createDataFrame(rows + [(None, None, None), (7, "", "aa")], "doc_id long, text string, domain string")
    got = mixing.mixing_rates(docs, docs, {"aa": 0.5, "zz": 0.5}, least=least).collect()
    assert len(got) == len(rows) + 2 and min(r.rate for r in got) >= least
    totals = [sum(r.rate * r.n_words * r.membership[k] for r in got) for k in (0, 1)]
    assert abs(totals[0] - totals[1]) < 0.01 * sum(totals)
    assert mixing.mixing_rates(docs.limit(0), docs.limit(0)).count() == 0


def test_classifiers_rank_held_out_rows(spark):
    # invented insults and junk, made up for the test
    rows = []
    for i in range(900):
        bad, junk = i % 4 == 0, i % 3 == 0
        text = " ".join([prose(40), *(["grumblefoo", "snarkwit"] if bad else [])])
        rows.append((i, text if not junk else " ".join(w + "###" for w in text.split()), int(bad), int(not junk)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic long, quality long")
    model = toxicity.train(table.where(~held_out()).select("doc_id", "text", F.col("toxic").cast("int").alias("label")))
    odd = table.unionByName(spark.createDataFrame([(None, None, 0, 0), (5, "", 0, 0)], table.schema))
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(odd, model).collect() if r.doc_id is not None and r.doc_id != 5}
    held = {r.doc_id for r in table.where(held_out()).collect()} - {5}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in held)
    stats = quality.document_statistics(odd)
    learned = quality.train(stats.join(table.where(~held_out()).select("doc_id", F.col("quality").alias("label")), "doc_id"))
    got = {r.doc_id: r.score for r in quality.quality_scores(stats, learned).collect() if r.doc_id is not None and r.doc_id != 5}
    assert all((got[i] >= 0.3) == (i % 3 != 0) for i in held)
    assert quality.train(stats.limit(0).withColumn("label", F.lit(1))) is None
    assert toxicity.train(table.limit(0).select("text", F.lit(1).alias("label"))).score(b"") < 0.5


def test_licence_training_reads_every_text(spark):
    from marquee.llm.licences import _ordinary_lines
    # made-up texts, more than a bounded sample would hold
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('Line ', id, ' of a story.\\nThe end.') AS text")
    assert _ordinary_lines(docs, [1]).agg({"n": "sum"}).first()[0] == 5001
