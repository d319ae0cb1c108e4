import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from marquee.llm.packing import END_OF_TEXT, encoder, pack, packed_sequences, plan, tokenised_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def _expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_those_of_the_tokenizer():
    texts = ["", " ", "a  b   c", "it's  they'll\n\n  x\t\ty \n", " a  b", "naïve élève 12 3.5!!", "a\x1cb \x85 c",
             "end<|endoftext|>of", "a  <|endoftext|> b <|endoftext|>", "日本語 текст\r\n", " lead", "trail ", "　  x", "'s 's ''s"]
    rng = random.Random(3)
    texts += ["".join(rng.choices("ab 's\n\t.,1é ​", k=60)) for _ in range(300)]
    encode = encoder(FOLDER)
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in texts] == _expected_ids(texts)


def _one_by_one(lengths, capacity):
    """Best fit in decreasing order, a piece at a time."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in free if r >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else capacity) - n)
    return len(free)


def test_plan_uses_as_many_sequences_as_packing_one_by_one():
    rng = random.Random(1)
    for capacity in (1, 10, 64, 100):
        for _ in range(40):
            lengths = [rng.choice([rng.randint(1, capacity), max(1, capacity // 3)]) for _ in range(rng.randint(1, 300))]
            steps = plan(Counter(lengths), capacity)
            used = {s["sequence"] + k // s["each"] for s in steps for k in range(s["last"] - s["first"])}
            assert len(used) == _one_by_one(lengths, capacity)


def test_pieces_fill_sequences_without_gaps_and_restore_every_text(spark):
    rng = random.Random(2)
    rows = [(i % 50 if i else None, " ".join(rng.choices(["one", "two", "three", "éé"], k=rng.choice([1, 5, 90, 400]))), i)
            for i in range(300)] + [(7, None, 1), (7, "", 2), (8, "same", 3), (8, "same", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    pieces = tokenised_pieces(docs, FOLDER, 64).cache()
    packed = pack(pieces, 64).collect()
    assert len(packed) == pieces.count()
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
        assert r.length == 64 or r.piece == 0
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) == _one_by_one([r.length for r in packed], 64)
    expected = Counter((d, tuple(ids) + (END_OF_TEXT,)) for (d, _, _), ids in zip(rows, _expected_ids([t or "" for _, t, _ in rows])))
    whole = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in tokenised_pieces(docs, FOLDER, 10**6).collect())
    assert whole == expected
    sequences = packed_sequences(docs, FOLDER, 64).collect()
    assert sum(s.length for s in sequences) == sum(len(s.ids) // 2 for s in sequences) == sum(len(k[1]) * n for k, n in expected.items())
    assert packed_sequences(docs.limit(0), FOLDER).count() == 0


def test_pack_takes_any_other_columns(spark):
    names = ["used", "first", "last", "each", "sequence", "offset"]
    rows = [(n % 50 + 1, *range(n, n + len(names))) for n in range(300)]
    pieces = spark.createDataFrame(rows, ", ".join(["length long", *(f"{n} long" for n in names)]))
    got = pack(pieces, 64)
    assert got.columns == ["length", *names[:-1], "sequence_id", "offset"] and got.count() == 300
