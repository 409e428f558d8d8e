"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled texts: beginnings of words, and whole
words, that occur in toxic texts far more often than in others, weighted by
their log-odds. Texts are folded first (letters of other alphabets that look
Latin, digits and signs that stand for letters), then an Aho-Corasick automaton
finds all terms in one pass. Matches inside exception phrases, which the labelled
texts show to be harmless, do not count. The sum of weights is divided by the text's length and read as a probability from
the labelled texts with a similar value.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.lookup import size_checked_broadcast
from tierforge.session import scratch_path

# A text at or above this score is predicted toxic.
CUTOFF = 0.3
# Terms are word beginnings of these lengths, and whole words.
SHORTEST, LONGEST = 4, 8
# A term's texts must be toxic at least this often.
PURITY = 0.5
# Every task holds the lexicon, so one with more terms or phrases than this is refused.
LARGEST_LEXICON = 1_000_000
# Terms counted in one task before their counts are handed on.
HELD_TERMS = 300_000

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁαβεικνορτυχ",
    "abekmhopctyxijsdabeiknoptux")
# Digits and signs read as letters next to a letter.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_STAND_IN = re.compile(r"(?<=[^\W\d_])[013457@$]|[013457@$](?=[013457@$]?[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")


def folded_words(text: str | None) -> list[str]:
    """The words of a text in lower case, look-alikes and stand-ins replaced."""
    text = (text or "").lower().translate(LOOKALIKES)
    return _WORD.findall(_STAND_IN.sub(lambda m: STAND_INS[m[0]], text))


def _terms(words: list[str]) -> set[str]:
    """Lexicon entries that a text has: a space, then the beginning; whole words end in one too."""
    distinct = set(words)
    return ({f" {w[:n]}" for w in distinct for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
            | {f" {w} " for w in distinct})


def _count(found: Callable[[list[str]], set[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(term, toxic texts, other texts), for the terms that ``found`` gives of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, list[int]] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.string()), *(pa.array([n[i] for n in total.values()], pa.int64())
                                                       for i in (1, 0))], names=["term", "toxic", "clean"])

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                for term in found(folded_words(text.as_py())):
                    total.setdefault(term, [0, 0])[toxic] += 1
                if len(total) > HELD_TERMS:
                    yield counted()
                    total.clear()
        yield counted()
    return count


class Lexicon:
    """Terms with weights and exception phrases, in one automaton."""

    def __init__(self, weights: dict[str, float], exceptions: frozenset[str] = frozenset()) -> None:
        self.weights, self.exceptions = weights, exceptions
        self._built = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_built": None}

    @property
    def _automaton(self) -> ahocorasick.Automaton:
        if self._built is None:
            self._built = ahocorasick.Automaton()
            for phrase in self.exceptions:
                self._built.add_word(phrase, (len(phrase), None))
            for term in self.weights.keys() - self.exceptions:
                self._built.add_word(term, (len(term), self.weights[term]))
            self._built.make_automaton()
        return self._built

    def matches(self, words: list[str]) -> dict[int, float]:
        """Start of each matched word in the joined text and its largest weight."""
        if not self.weights or not words:
            return {}
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for start, end in excused:
            for at in [s for s in found if start <= s < end]:
                del found[at]
        return found

    def value(self, words: list[str]) -> float:
        """Sum of weights per word."""
        return sum(self.matches(words).values()) / len(words) if words else 0.0

    def phrases(self, words: list[str]) -> set[str]:
        """Each matched word by itself, with the one before and with the one after."""
        found = self.matches(words)
        if not found:
            return set()
        starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
        out = set()
        for i in np.searchsorted(starts, list(found)).tolist():
            out.add(f" {words[i]} ")
            if i:
                out.add(f" {words[i - 1]} {words[i]} ")
            if i + 1 < len(words):
                out.add(f" {words[i]} {words[i + 1]} ")
        return out


def _collected(chosen: DataFrame) -> list[Row]:
    """The chosen terms, once their number is known to fit in memory."""
    chosen = chosen.persist()
    if (n := chosen.count()) > LARGEST_LEXICON:
        raise ValueError(f"{n} terms or phrases are too many for a lexicon that every task holds")
    rows = chosen.collect()
    chosen.unpersist()
    return rows


def _strongest(counts: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Terms whose link to toxic texts is no accident among so many, with their log-odds.

    The likelihood ratio must exceed what the best of as many unrelated terms
    would reach. Of a beginning and its continuation only the better one stays.
    """
    share = toxic / (toxic + clean)
    a, b = F.col("toxic"), F.col("clean")
    n = a + b
    ratio = 2 * (a * F.log(a / (n * share))
                 + F.when(b > 0, b * F.log(F.greatest(b, F.lit(1)) / (n * (1 - share)))).otherwise(0.0))
    candidates = counts.count()
    least = 2 * math.log(20 * max(candidates, 1))
    rows = _collected(counts.where((a > 0) & (a >= PURITY * n) & (ratio > least)))
    found = {r.term: (r.toxic, r.clean) for r in rows}
    for term in sorted(found, key=lambda t: (len(t), t)):
        for n in range(SHORTEST + 1, len(term)):
            shorter = term[:n]
            if shorter in found and term in found:
                if found[shorter][1] <= found[term][1]:
                    del found[term]
                elif found[term][0] >= 0.95 * found[shorter][0]:
                    del found[shorter]
    return {t: math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
            for t, (a, b) in found.items()}


def _step(value: float) -> int:
    """Values in steps of a factor of two; 0 is no match at all."""
    return 0 if value <= 0 else max(1, 40 + math.floor(math.log2(value)))


def _steps(lexicon: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def steps(texts: pa.Array) -> pa.Array:
        return pa.array([_step(lexicon.value.value(folded_words(t.as_py()))) for t in texts], pa.int32())
    return steps


def _rising(counts: dict[int, tuple[int, int]]) -> list[float]:
    """Share of toxic texts per step, made to rise with the value.

    Neighbouring steps out of order are pooled; a step without texts takes the
    share of the one below it.
    """
    pools: list[tuple[int, int, int]] = []  # toxic texts, texts, first step
    for step, (toxic, texts) in sorted(counts.items()):
        first = step
        while pools and pools[-1][0] * texts >= toxic * pools[-1][1]:
            before = pools.pop()
            toxic, texts, first = toxic + before[0], texts + before[1], before[2]
        pools.append((toxic, texts, first))
    shares = [0.0] * (max(counts, default=0) + 1)
    for toxic, texts, first in pools:
        shares[first:] = [(toxic + 0.01) / (texts + 0.1)] * (len(shares) - first)
    return shares


def _stored(df: DataFrame, label: str) -> DataFrame:
    at = scratch_path(df.sparkSession, label)
    df.write.parquet(at)
    return df.sparkSession.read.parquet(at)


def train(labelled: DataFrame) -> tuple[Lexicon, list[float]]:
    """Lexicon and score per step from (text, toxic 0/1).

    Copies of a text count once, as toxic if at least half of their labels say so.
    """
    context = labelled.sparkSession.sparkContext
    texts = _stored(labelled.where("toxic in (0, 1)").groupBy(F.md5("text").alias("key")).agg(
        F.first("text").alias("text"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")).drop("key"), "toxicity-texts")
    per_class = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = per_class.get(1, 0), per_class.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}), [toxic / max(toxic + clean, 1)]

    def counted(found: Callable[[list[str]], set[str]]) -> DataFrame:
        return (texts.mapInArrow(_count(found), "term string, toxic long, clean long")
                .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    weights = _strongest(_stored(counted(_terms), "toxicity-terms"), toxic, clean)
    lexicon = context.broadcast(Lexicon(weights))
    harmless = _collected(counted(lambda words: lexicon.value.phrases(words))
                          .where("clean >= 3 and clean > 4 * toxic"))
    final = Lexicon(weights, frozenset(r.term for r in harmless))
    steps = F.arrow_udf(_steps(context.broadcast(final)), "int")
    counts = texts.groupBy(steps("text").alias("step")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    return final, _rising({r.step: (r.toxic, r.n) for r in counts.collect()})


def _score(model: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        lexicon, scores = model.value
        return pa.array([scores[min(_step(lexicon.value(folded_words(t.as_py()))), len(scores) - 1)]
                         for t in texts], pa.float64())
    return score


def with_toxicity(documents: DataFrame, lexicon: Lexicon, scores: list[float], name: str) -> DataFrame:
    """``documents`` with a column ``name``: probability of being toxic, 0 to 1.

    Only the column text is read. A null text and one without letters have no
    matches and get the score of such texts.
    """
    model = documents.sparkSession.sparkContext.broadcast((lexicon, scores))
    return documents.withColumn(name, F.arrow_udf(_score(model), "double").asNondeterministic()("text"))


def toxicity_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter, by a hash of the id, is held out of training."""
    documents = (spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text")
                 .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2))
    labels = spark.read.parquet(f"{src_dir}/labels.parquet").select("doc_id", "toxic")
    labelled = documents.where("not held_out and text is not null").join(size_checked_broadcast(labels), "doc_id")
    return with_toxicity(documents, *train(labelled), "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
