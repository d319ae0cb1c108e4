"""Token counts of whole texts without encoding them.

A tokenizer cuts a text into pre-tokens (words, digits, signs) and encodes each on its own, so a
text has as many tokens as its pre-tokens have pieces.  The pieces are counted once for each distinct
pre-token of the corpus.  The counts then meet the pre-token frequencies of each document:

* for the most frequent pre-tokens, a table of fixed size, while the document is read;
* for all others in a join, which leaves a few rows for each document.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table, slices, texts, written

VOCABULARY = "word_bpe_49k.json"
#: Pre-tokens whose counts every task holds, and their greatest length in characters.
FREQUENT, _SHORT = 250_000, 40
_SIGNS = ".,;:!?)"
#: Distinct words that a task remembers or counts at a time.
_WORDS = 200_000


class _PreTokens(dict):
    """The pre-tokens of a word (bytes without ASCII white space), worked out once.

    White space ends every pre-token, so that words can be taken one by one.  A special token's string
    inside a word is cut out first and stays as it is.  Most words are letters with perhaps a few signs at
    the end; where the tokenizer makes lower-case letters and signs of those, so does Python, much faster.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(sorted(special, key=len, reverse=True))})") if special else None
        self.plain = self._split(f"Éa{_SIGNS}") == ["éa", _SIGNS]

    def _split(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def __missing__(self, word: bytes) -> list[str]:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(_SIGNS)
        # Python alone has a special lower case for a sigma at the end of a word
        if self.plain and letters.isalpha() and "Σ" not in letters and is_normalized("NFC", letters):
            found = [letters.lower(), text[len(letters):]] if len(letters) < len(text) else [letters.lower()]
        else:
            found = []
            for k, part in enumerate(self.special.split(text) if self.special else [text]):
                found += [part] if k % 2 else self._split(part)
        if len(self) < _WORDS:
            self[word] = found
        return found


def _frequencies(vocabulary):
    """(pre_token, n) of a task's documents, summed as far as memory allows."""
    def rows(batches):
        from tokenizers import Tokenizer
        pre_tokens, words = _PreTokens(Tokenizer.from_str(vocabulary.value)), Counter()

        def summed():
            out = Counter()
            for word, n in words.items():
                for token in pre_tokens[word]:
                    out[token] += n
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(out), pa.string()), pa.array(list(out.values()), pa.int64())],
                                              ["pre_token", "n"])

        for batch in slices(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words.update(text.split())
                if len(words) > _WORDS:
                    yield summed()
        yield summed()
    return rows


def _pieces(vocabulary):
    """(pre_token, n, pieces): how many tokens each pre-token becomes."""
    def rows(batches):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(vocabulary.value)
        for batch in slices(batches, 5000):
            found = tokenizer.encode_batch_fast(batch.column("pre_token").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(f) for f in found], pa.int64())],
                                             ["pre_token", "n", "pieces"])
    return rows


def _frequent(pieces: DataFrame) -> dict[str, int]:
    """Pieces of the most frequent pre-tokens, at most ``FREQUENT``: those above a threshold on their number."""
    band = F.floor(4 * F.log2("n")).alias("band")
    short = pieces.where(F.length("pre_token") <= _SHORT)
    bands, total, least = short.groupBy(band).count().orderBy(F.desc("band")).collect(), 0, None
    for row in bands:
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["band"]
    if least is None:
        return {}
    top = short.where(F.floor(4 * F.log2("n")) >= least).select("pre_token", "pieces").toPandas()
    return dict(zip(top["pre_token"], top["pieces"].tolist()))


def _document_rows(vocabulary, frequent):
    """For each document: the pieces of its frequent pre-tokens, and its other pre-tokens with their number."""
    def rows(batches):
        from tokenizers import Tokenizer
        pre_tokens, pieces = _PreTokens(Tokenizer.from_str(vocabulary.value)), frequent.value

        class Known(dict):
            """Pieces of a word's frequent pre-tokens, and its other pre-tokens."""
            def __missing__(self, word):
                found = pre_tokens[word]
                value = sum(pieces.get(t, 0) for t in found), [t for t in found if t not in pieces]
                if len(self) < _WORDS:
                    self[word] = value
                return value

        known, row = Known(), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            out, tokens, numbers, ends = [], [], [], [0]
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                total, rare = 0, Counter()
                for word, n in Counter(text.split()).items():
                    some, others = known[word]
                    total += some * n
                    for token in others:
                        rare[token] += n
                tokens += rare
                numbers += rare.values()
                ends.append(len(tokens))
                out.append((row, len(text), total))
                row += 1
            others = pa.StructArray.from_arrays([pa.array(tokens, pa.string()), pa.array(numbers, pa.int64())], ["pre_token", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 3)],
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)], ["doc_id", "row", "n_bytes", "known", "rare"])
    return rows


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row: UTF-8 bytes, and tokens without added ones.

    ``vocabulary`` is the content of a tokenizer's JSON file whose pre-tokens end at white space.
    Strings of special tokens inside a text count as one token, as when the text is encoded.  Null and
    empty texts have no tokens; repeated rows and null ids stay as they are.
    """
    docs = texts(docs, id_col, text_col)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    distinct = (docs.select("text").mapInArrow(_frequencies(shared), "pre_token string, n long")
                .groupBy("pre_token").agg(F.sum("n").alias("n")))
    pieces = written(distinct.mapInArrow(_pieces(shared), "pre_token string, n long, pieces long"), "pieces")
    frequent = context.broadcast(_frequent(pieces))

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = written(docs.mapInArrow(_document_rows(shared, frequent), f"doc_id {kind}, row long, n_bytes long, known long, "
                                      "rare array<struct<pre_token: string, n: long>>"), "frequencies")
    rare = counted.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    rest = (rare.join(pieces.select("pre_token", "pieces"), "pre_token").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("pieces")).alias("rest")))
    return counted.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))


def counted_documents(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    return token_counts(read_table(spark, sf_dir, "documents"), vocabulary).withColumn("over_limit", F.col("n_tokens") > limit)
