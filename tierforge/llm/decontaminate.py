"""Finding and removing benchmark passages in training text.

Each task indexes its own share of the documents (a shard of a few megabytes)
with an FM-index over word numbers, searches every benchmark phrase in it, and
merges the places found into spans. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.fm_index import FMIndex
from tierforge.llm.text import LETTERS_AND_DIGITS, Block, Runs, blocks, free_name
from tierforge.session import scratch_path

PHRASE_WORDS = 13
# A document with at least one word in this many inside benchmark phrases is contaminated.
CONTAMINATED_ONE_IN = 20
# Benchmark text held by one search pass; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

FOUND_TYPE = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
              "spans:array<struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>>>")


class Phrases:
    """Distinct phrases of benchmark items as word numbers, and the items of each."""

    def __init__(self, items: list[tuple[str | None, bytes | None]]) -> None:
        texts = pa.array([text for _, text in items], pa.binary())
        found: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        words = [(block, block.lowered().runs(LETTERS_AND_DIGITS)) for block in blocks(texts)]
        self.known = np.unique(np.concatenate([w.hash for _, w in words] or [np.zeros(0, np.uint64)]))
        number = 0
        for block, runs in words:
            codes = self.codes(runs)
            for d in range(len(block)):
                own = codes[runs.first[d]:runs.first[d + 1]]
                size = min(PHRASE_WORDS, len(own))
                for at in range(len(own) - size + 1 if size else 0):
                    found[size][own[at:at + size].tobytes()].add(items[number][0])
                number += 1
        self.by_size = [(np.frombuffer(b"".join(p), np.int64).reshape(-1, size), list(p.values()))
                        for size, p in found.items()]

    def codes(self, runs: Runs) -> np.ndarray:
        """Word numbers from 2; 1 is any word that no item has."""
        if not len(self.known):
            return np.ones(len(runs.hash), np.int64)
        distinct, back = np.unique(runs.hash, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
        return np.where(self.known[at] == distinct, at + 2, 1)[back]


def _search(block: Block, phrases: Phrases, earlier: list[dict | None]) -> Iterator[dict]:
    """What one shard's documents have of the phrases, added to what earlier passes found."""
    runs = block.lowered().runs(LETTERS_AND_DIGITS)
    n_docs, n_words = len(block), len(runs.start)
    begins = runs.first[:-1] + np.arange(n_docs)
    place = np.arange(n_words) + runs.doc
    symbols = np.zeros(n_words + n_docs, np.int64)
    symbols[place] = phrases.codes(runs)
    edges = np.zeros(n_words + n_docs + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    index = FMIndex(symbols, begins)
    for rows, names in phrases.by_size:
        low, high = index.search(rows)
        counts = high - low
        phrase = np.repeat(np.arange(len(rows)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        at = index.locate(row)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + rows.shape[1], -1)
        doc = np.searchsorted(begins, at, "right") - 1
        for key in np.unique(doc * len(rows) + phrase).tolist():
            items[key // len(rows)] |= names[key % len(rows)]
    for d, found in enumerate(earlier):
        for span in (found or {}).get("spans") or ():
            edges[begins[d] + span["first_word"]] += 1
            edges[begins[d] + span["last_word"] + 1] -= 1
        items[d].update((found or {}).get("items") or ())
    hit = np.cumsum(edges)[place] > 0
    for d in range(n_docs):
        first, last = runs.first[d], runs.first[d + 1]
        own = np.diff(np.concatenate(([0], hit[first:last].astype(np.int8), [0])))
        zero = block.characters[block.bounds[d]]
        yield {
            "n_words": int(last - first), "n_hit": int(hit[first:last].sum()),
            "items": sorted(i for i in items[d] if i is not None) if d in items else [],
            "spans": [{"first_word": a, "last_word": b - 1,
                       "start": int(block.characters[runs.start[first + a]] - zero),
                       "end": int(block.characters[runs.end[first + b - 1]] - zero)}
                      for a, b in zip(np.flatnonzero(own == 1).tolist(),
                                      np.flatnonzero(own == -1).tolist(), strict=True)],
        }


def _searcher(phrases: Broadcast) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, row = [], 0
        for block in blocks(texts):
            out += _search(block, phrases.value, earlier[row:row + len(block)].to_pylist())
            row += len(block)
        return pa.array(out, _ARROW_TYPE)
    return search


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [benchmark.where(part == k) for k in range(parts)]


def _hits(part: DataFrame, earlier: Column) -> Column:
    """What the column ``text`` has of one part's phrases, added to ``earlier`` hits."""
    items = part.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()
    phrases = part.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in items]))
    return F.arrow_udf(_searcher(phrases), FOUND_TYPE).asNondeterministic()(
        F.col("text").cast("binary"), earlier)


def _with_earlier_hits(documents: DataFrame, parts: list[DataFrame], name: str) -> DataFrame:
    """``documents`` with a column ``name``: the items and spans of all ``parts``, null for none.

    The documents are written once. Each pass reads only their texts and keeps
    only those with hits, whose spans are joined back at the end.
    """
    spark, row = documents.sparkSession, free_name(documents, "row_id")
    at = scratch_path(spark, "benchmark-texts")
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(at)
    rows = spark.read.parquet(at)
    found = scratch_path(spark, "benchmark-hits")
    for part in parts:
        hits = rows.select(row, _hits(part, F.lit(None).cast(FOUND_TYPE)).alias(name))
        hits.where(f"{name}.n_hit > 0").write.mode("append").parquet(found)
    merged = spark.read.parquet(found).groupBy(row).agg(F.struct(
        F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
        F.flatten(F.collect_list(f"{name}.items")).alias("items"),
        F.flatten(F.collect_list(f"{name}.spans")).alias("spans")).cast(FOUND_TYPE).alias(name))
    return rows.join(merged, row, "left").drop(row)


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``documents`` with a struct column ``name``: its words, hit words, items and spans.

    ``spans`` are merged stretches of words inside benchmark phrases, as word
    numbers and as code points (end exclusive), ready to be cut out. Words are
    runs of letters, digits and non-ASCII characters with A-Z lower-cased; a
    phrase is 13 consecutive words of an item, or all words of a shorter item.
    Null texts and items have no words; an item without an id marks words but
    is not listed. Each pass over the documents searches a part of the
    benchmark of bounded size.
    """
    *others, last = _parts(benchmark)
    if others:
        documents = _with_earlier_hits(documents, others, name)
        return documents.withColumn(name, _hits(last, F.col(name)))
    return documents.withColumn(name, _hits(last, F.lit(None).cast(FOUND_TYPE)))


_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                                  ("start", pa.int64()), ("end", pa.int64())])))])


def _contaminated(found: str) -> Column:
    return ((F.col(f"{found}.n_hit") > 0)
            & (CONTAMINATED_ONE_IN * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words")))


def keep_uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns."""
    name = free_name(documents, "benchmark_hits")
    return with_benchmark_hits(documents, benchmark, name).where(~_contaminated(name)).drop(name)


def contamination_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per document: words inside benchmark phrases, the items found, and the verdict."""
    documents = spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(documents, spark.read.parquet(f"{src_dir}/benchmark.parquet"), "hits")
    return found.select(
        "doc_id", "hits.n_words", "hits.n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        _contaminated("hits").alias("contaminated"),
        F.col("hits.spans").alias("spans"))
