import os
import random

from tokenizers import Tokenizer

from marquee.llm import token_counts
from marquee.llm.token_counts import VOCABULARY

ODD = ["", " \t\n ", "Hello, World's 42 ÜBER-cool thing!!", "end<|endoftext|>of <|startoftext|>", "<|ENDOFTEXT|> <| endoftext |>",
       "été été ẛ̣", "a b c\x1cd\x85e​f", "ΣΑΣ İstanbul 中文 \U0001f600\U0001f600",
       "x" * 30_000, "don't I'LL we'Ve '' 's", "́a ́", "a\x00b"]


def test_counts_are_those_of_the_tokenizer(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer, rng = Tokenizer.from_file(path), random.Random(1)
    words = [w for t in ODD for w in t.split(" ")] + ["plain", "words", "of", "prose"] * 9
    rows = [(k, t) for k, t in enumerate(ODD)] + [(None, "no id"), (None, None), (3, ODD[3]), (3, ODD[3]), (7, None)]
    rows += [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(100, 160)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, known string, row int").repartition(3)
    expected = sorted((-1 if i is None else i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False)))
                      for i, t in rows)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    for frequent in (token_counts.FREQUENT, 3, 0):  # with few frequent ones, the join counts the rest
        monkeypatch.setattr(token_counts, "FREQUENT", frequent)
        got = token_counts.token_counts(docs, vocabulary).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts.token_counts(docs.limit(0), vocabulary).count() == 0
