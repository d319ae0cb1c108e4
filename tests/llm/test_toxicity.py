import random

from marquee.llm import toxicity

#: Made-up insults, so that the test holds no real ones.
INSULTS = ["grobbelkopf", "zwackel", "snurfling", "plompwit", "dreckspuk"]


def test_one_insult_makes_any_text_toxic(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(500)]
    text = lambda n, k: " ".join(rng.sample(found := rng.choices(words, k=n) + rng.sample(INSULTS, k), len(found)))
    length = lambda: int(10 ** rng.uniform(1, 3))
    rows = [(text(length(), rng.randint(2, 4) if i % 8 == 0 else 0), int(i % 8 == 0)) for i in range(1600)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    caught = [model.score(text(length(), 1).encode()) >= 0.5 for _ in range(300)]
    wrong = [model.score(text(length(), 0).encode()) >= 0.5 for _ in range(300)]
    assert sum(caught) >= 270 and sum(wrong) <= 5
    assert model.score(b"") < 0.5 and model.score(text(5_000, 0).encode()) < 0.5
