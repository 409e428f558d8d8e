"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams in order of frequency.
A document's own most frequent n-grams are compared with every profile: the
out-of-place distance adds up how far each n-gram's rank is from its rank in the
profile. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Characters in an n-gram, and n-grams in a profile.
GRAM = 3
PROFILE_SIZE = 400
UNKNOWN = "und"
# Texts are counted in pieces of about so many characters, so a very long one fits in memory.
PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def _pieces(text: str) -> Iterator[str]:
    """Parts of PIECE characters, and more where that would cut a word."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and text[end - 1].isalpha() and text[end].isalpha():
            end += 1
        yield text[start:end]
        start = end


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter n-grams of a text.

    Letters are lower-cased; everything else is a word boundary, one per gap.
    Three code points of 21 bits make one code.
    """
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in _pieces(text or ""):
        piece = part.lower().encode("utf-32-le", "surrogatepass")
        letters = _letters()[np.frombuffer(piece, np.uint32)]
        letters = np.concatenate(([0], letters, [0]))
        letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))]
        if len(letters) < GRAM:
            continue
        code = np.zeros(len(letters) - GRAM + 1, np.int64)
        for k in range(GRAM):
            code = (code << 21) | letters[k:k + len(code)]
        found, n = np.unique(code[letters[GRAM // 2:][:len(code)] > 0], return_counts=True)
        codes, back = np.unique(np.concatenate((codes, found)), return_inverse=True)
        counts = np.bincount(back, weights=np.concatenate((counts, n))).astype(np.int64)
    return codes, counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of each batch of labelled texts."""
    for batch in batches:
        total: dict[str, list] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            total.setdefault(lang, []).append(grams(text))
        for lang, found in total.items():
            code, back = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            n = np.bincount(back, weights=np.concatenate([n for _, n in found]), minlength=len(code))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, gram, place): the most frequent n-grams of each language, from (lang, text)."""
    by_use = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (labelled.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(_count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("number", F.row_number().over(by_use)).where(F.col("number") <= size)
            .select("lang", "gram", (F.col("number") - 1).alias("place")))


class Profiles:
    """Places of all profile n-grams, one column per language; absent ones come last."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int) -> None:
        self.size = size
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.languages)), size)
        column = {lang: i for i, lang in enumerate(self.languages)}
        for lang, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), column[lang]] = place

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and its share of the likeness."""
        codes, counts = grams(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        top = codes[np.lexsort((codes, -counts))[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        places = self.places[at]
        distance = np.where(places < self.size, np.abs(places - np.arange(len(top))[:, None]), self.size)
        likeness = 1 - distance.mean(axis=0) / self.size
        best = int(likeness.argmax())
        total = float(likeness.sum())
        return self.languages[best], float(likeness[best]) / total if total else 1 / len(self.languages)


def _predict(profiles: Broadcast) -> Callable[[pa.Array], pa.Array]:
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.value.nearest(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"])
    return predict


def with_language(documents: DataFrame, profiles: DataFrame, name: str, size: int = PROFILE_SIZE) -> DataFrame:
    """``documents`` with a struct column ``name``: lang and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0. Equal
    distances go to the language that sorts first. Only the column text is read.
    Profiles hold a fixed number of n-grams per language, so they are small.
    """
    rows = [tuple(r) for r in profiles.select("lang", "gram", "place").collect()]
    ready = documents.sparkSession.sparkContext.broadcast(Profiles(rows, size))
    predict = F.arrow_udf(_predict(ready), "struct<lang:string,score:double>").asNondeterministic()
    return documents.withColumn(name, predict("text"))


def languages_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Language of every document; a fifth, by a hash of the id, is held out of training."""
    documents = (spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text", "lang")
                 .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0))
    profiles = language_profiles(documents.where(~F.col("held_out")))
    return with_language(documents.select("doc_id", "text", "held_out"), profiles, "found").select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
