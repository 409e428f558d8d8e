"""Near-duplicate join: all pairs of texts whose word 5-grams overlap enough.

Every text gets a MinHash signature. Texts that agree in one band of it meet
in a bucket, where each pair's values are compared a few at a time: as soon as
the posterior probability of reaching the threshold falls below a tolerance,
the pair is dropped. The pairs left are verified on their full texts.

Exact copies are collapsed to one text first. A bucket with very many texts is
cut into blocks that are compared block by block in separate tasks, so neither
a mass of copies nor a passage that many texts share meets in one task, and no
pair is left out for the size of its bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.text import SPACES, Block, blocks, mix
from tierforge.operators.lookup import size_checked_broadcast
from tierforge.session import scratch_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair exactly at the threshold misses all bands with probability 5e-5.
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
# Values compared before each decision, and the posterior probability below
# which a pair is dropped. A pair at the threshold is dropped about as rarely.
STEPS = (25, 50, 75, 100, HASHES)
TOLERANCE = 1e-6
# Texts of one bucket, and their bytes, in one block; a task compares two blocks.
BUCKET_BLOCK = 1024
BUCKET_BYTES = 32 << 20
# Tasks that share the rows of one large group.
GROUP_PARTS = 64
# Pairs compared at once.
PAIR_BLOCK = 1 << 18


@lru_cache(maxsize=1)
def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20240229)
    values = random.integers(0, 1 << 32, (2, HASHES, 1), dtype=np.uint32)
    return values[0] | np.uint32(1), values[1]


def _shingles(block: Block) -> Iterator[np.ndarray]:
    """Distinct 64-bit hashes of the word 5-grams of each document.

    Words are lower-cased (A-Z) and end at white space. A text with fewer
    than five words is one shingle; a text without words has none.
    """
    words = block.lowered().runs(~SPACES)
    at, window = words.windows(SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.first)
    for d in range(len(block)):
        first, last = words.first[d], words.first[d + 1]
        if last - first >= SHINGLE_WORDS:
            yield np.unique(window[bounds[d]:bounds[d + 1]])
        elif last > first:
            placed = mix(words.hash[first:last] + np.arange(last - first, dtype=np.uint64))
            yield np.bitwise_xor.reduce(placed, keepdims=True)
        else:
            yield np.zeros(0, np.uint64)


def sign(texts: pa.Array) -> pa.Array:
    """One byte of each of the MinHash values of every text; null for a text without words."""
    factor, offset = _hash_family()
    out = []
    for block in blocks(texts):
        for shingles in _shingles(block):
            if not len(shingles):
                out.append(None)
                continue
            values = (shingles >> np.uint64(16)).astype(np.uint32)
            least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
            for k in range(0, len(values), 2048):
                least = np.minimum(least, (values[k:k + 2048] * factor + offset).min(axis=1))
            out.append(((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes())
    return pa.array(out, pa.binary())


@lru_cache(maxsize=1)
def fewest_matches() -> dict[int, int]:
    """Matching values that a pair needs after each step to stay.

    With a uniform prior on the similarity, and one-byte values that also
    agree by chance once in 256, the posterior after m matches of n follows
    from the binomial likelihood summed over a fine grid.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    agree = grid + (1 - grid) / 256
    out = {}
    for n in STEPS:
        for m in range(n + 1):
            log = m * np.log(agree) + (n - m) * np.log1p(-agree)
            likelihood = np.exp(log - log.max())
            if likelihood[grid >= THRESHOLD].sum() >= TOLERANCE * likelihood.sum():
                out[n] = m
                break
    return out


def _pairs_of_runs(start: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All index pairs i < j within each run, in blocks."""
    row = np.repeat(start + size, size) - 1
    i = np.concatenate([np.arange(a, a + n) for a, n in zip(start, size, strict=True)] or [row])
    partners = row - i
    upto = np.cumsum(partners)
    at = 0
    while at < len(i):
        done = upto[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(upto, done + PAIR_BLOCK, "right")))
        left = np.repeat(i[at:to], partners[at:to])
        offset = np.arange(len(left)) - np.repeat(upto[at:to] - partners[at:to] - done, partners[at:to])
        yield left, left + 1 + offset
        at = to


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each bucket with the later ones they may be similar to; input is sorted by bucket."""
    needed = fewest_matches()
    rest: pa.Table | None = None

    def compare(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        bucket, low, high, side, band, text = (
            table.column(c).to_numpy() for c in ("bucket", "low", "high", "side", "band", "text_id"))
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()),
                                  np.uint8).reshape(-1, HASHES)
        new = np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1])
                              | (high[1:] != high[:-1])))
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(bucket)))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in _pairs_of_runs(start[size > 1], size[size > 1]):
            keep = (low[i] == high[i]) | (side[i] != side[j])
            i, j, matches, seen = i[keep], j[keep], 0, 0
            for n in STEPS:
                matches = matches + (signature[i, seen:n] == signature[j, seen:n]).sum(axis=1)
                keep = matches >= needed[n]
                i, j, matches, seen = i[keep], j[keep], matches[keep], n
            # A pair may meet in several bands; the first one reports it.
            same = (signature[i] == signature[j]).reshape(-1, BANDS, ROWS).all(axis=2)
            keep = same.argmax(axis=1) == band[i]
            left.append(i[keep])
            right.append(j[keep])
        i, j = np.concatenate(left), np.concatenate(right)
        rows = np.unique(np.concatenate((i, j)))
        partners = np.bincount(np.searchsorted(rows, i), minlength=len(rows))
        later = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(partners))), pa.int32()),
                                         pa.array(text[j[np.argsort(i, kind="stable")]]))
        kept = table.select(["bucket", "low", "high", "text_id", "copies"]).take(pa.array(rows))
        return kept.append_column("later", later).combine_chunks()

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = [table.column(c).to_numpy() for c in ("bucket", "low", "high")]
        same = np.logical_and.reduce([k == k[-1] for k in keys]) if table.num_rows else np.zeros(0, bool)
        cut = len(same) - int(same[::-1].argmin()) if len(same) and not same.all() else 0
        if cut:
            yield from compare(table.slice(0, cut)).to_batches()
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield from compare(rest).to_batches()


def _verify(bucket: pa.Table) -> pa.Table:
    """Exact comparison of one bucket's pairs.

    Returns each linked text once: how many documents this bucket links it to,
    and the smallest text it is tied to here. The pairs themselves, whose
    number may grow with the square of the bucket, stay inside the task.
    """
    number = bucket.column("text_id").to_pylist()
    copies = dict(zip(number, bucket.column("copies").to_pylist(), strict=True))
    texts = blocks(bucket.column("text").combine_chunks())
    sets = dict(zip(number, (s for block in texts for s in _shingles(block)), strict=True))
    linked: Counter[int] = Counter()
    parent = {n: n for n in number}

    def root(n: int) -> int:
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, later in zip(number, bucket.column("later").to_pylist(), strict=True):
        for b in later:
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) < THRESHOLD * max(len(x), len(y)):
                continue
            both = len(np.intersect1d(x, y, assume_unique=True))
            if both >= THRESHOLD * (len(x) + len(y) - both):
                linked[a] += copies[b]
                linked[b] += copies[a]
                first, second = sorted((root(a), root(b)))
                parent[second] = first
    found = list(linked)
    return pa.table({"text_id": pa.array(found, pa.int64()),
                     "linked": pa.array([linked[n] for n in found], pa.int64()),
                     "tied_to": pa.array([root(n) for n in found], pa.int64())})


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back."""
    at = scratch_path(df.sparkSession, label)
    df.write.parquet(at)
    return df.sparkSession.read.parquet(at)


def distinct_texts(numbered: DataFrame) -> DataFrame:
    """One row per different text: its smallest row number, its copies and its signature."""
    return _stored(numbered.groupBy("text_key").agg(
        F.min("row_id").alias("text_id"), F.count("*").alias("copies"), F.min("n_bytes").alias("n_bytes"),
        F.min("signature").alias("signature")), "near-texts")


def similar_texts(texts: DataFrame, numbered: DataFrame) -> DataFrame:
    """Texts with others at or above the threshold: (text_id, linked, tied_to).

    A text has one row per bucket in which pairs of it were found; each pair is
    counted in one bucket only. ``linked`` counts documents, ``tied_to`` is the
    smallest text connected to it in that bucket.
    """
    signed = texts.where("signature is not null")
    bands = signed.select("text_id", "n_bytes", F.posexplode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", k * ROWS + 1, ROWS)) for k in range(BANDS)
    ])).alias("band", "bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("bytes")).where("n > 1")
    blocks_of = F.ceil(F.greatest(F.col("n") / BUCKET_BLOCK, F.col("bytes") / BUCKET_BYTES)).cast("int")
    met = (bands.join(shared, "bucket")
           .withColumn("side", F.pmod(F.xxhash64("text_id"), blocks_of).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks_of - 1)))
           .select("bucket", "band", "text_id", "side",
                   F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
           .join(signed.select("text_id", "copies", "signature"), "text_id"))
    key = ["bucket", "low", "high"]
    likely = _stored(met.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _compare, "bucket long, low int, high int, text_id long, copies long, later array<long>"), "near-likely")
    # Only texts of likely pairs travel, each to the buckets that compare it.
    needed = size_checked_broadcast(likely.select(F.col("text_id").alias("row_id")).distinct())
    bodies = numbered.join(needed, "row_id", "left_semi").select(
        F.col("row_id").alias("text_id"), F.col("document.text").cast("binary").alias("text"))
    return _stored(likely.join(bodies, "text_id").groupBy(*key).applyInArrow(
        _verify, "text_id long, linked long, tied_to long"), "near-links")


def _with_least(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with a column ``least``: the smallest ``value`` among those of their ``key``.

    The rows of a key are dealt over parts by their value. A minimum is taken
    per part and the parts' minima are combined, so no task holds a large group.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(value), F.lit(GROUP_PARTS)))
    parts = parted.groupBy(key, "part").agg(F.min(value).alias("least"))
    return parted.join(parts.withColumn("least", F.min("least").over(Window.partitionBy(key))),
                       [key, "part"]).drop("part")


def connected(links: DataFrame) -> DataFrame:
    """(text_id, group_id): the smallest text of each connected set of links.

    Alternates two steps until nothing changes: every text ties its larger,
    then its smaller neighbours to the smallest one it knows. Each step is an
    aggregate and a join over the links; the number of rounds grows with the
    logarithm of the longest chain.
    """
    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        else:
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        tied = _with_least(edges, "a", "b").withColumn("least", F.least("least", "a"))
        if larger:
            return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return tied.selectExpr("inline(array(struct(b AS a, least AS b), struct(a, least AS b)))")

    edges, before = links.where("text_id != tied_to").select(
        F.col("text_id").alias("a"), F.col("tied_to").alias("b")), None
    while True:
        edges = _stored(tie(tie(edges, True), False).where("a != b").distinct(), "near-groups")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("group_id"))
        before = now


def _numbered(documents: DataFrame) -> DataFrame:
    """Documents with a row number that stays the same on every later read."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return _stored(documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.monotonically_increasing_id().alias("row_id"), F.md5(text).alias("text_key"),
        F.octet_length(text).alias("n_bytes"),
        F.arrow_udf(sign, "binary")(text).alias("signature")), "near-rows")


def near_duplicate_links(documents: DataFrame) -> DataFrame:
    """One row per document: its group, its copies and its links.

    ``class_id`` is the smallest doc_id among the documents tied together by
    copies and links (similarity of word 5-grams of at least 0.8);
    ``n_copies`` counts other documents with the same text, ``n_links`` other
    documents at or above the threshold, copies included. Documents without
    words (null, empty, blank) are copies of those with the same text only;
    null counts as empty. Repeated rows count as copies. Columns other than
    doc_id and text are ignored.
    """
    rows = _numbered(documents.select("doc_id", "text"))
    texts = distinct_texts(rows)
    links = similar_texts(texts, rows)
    linked = links.groupBy("text_id").agg(F.sum("linked").alias("linked"))
    groups = connected(links)
    known = (texts.select("text_key", "text_id", "copies").join(linked, "text_id", "left")
             .join(groups, "text_id", "left")
             .select("text_key", F.coalesce("group_id", "text_id").alias("group_id"), "copies",
                     F.coalesce("linked", F.lit(0)).alias("linked")))
    named = _stored(rows.select("document.doc_id", "text_key").join(known, "text_key"), "near-members")
    return _with_least(named, "group_id", "doc_id").select(
        "doc_id", F.col("least").alias("class_id"), (F.col("copies") - 1).alias("n_copies"),
        (F.col("linked") + F.col("copies") - 1).alias("n_links"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The document that comes first in the table stays; one without words stays
    once per different text.
    """
    rows = _numbered(documents)
    texts = distinct_texts(rows)
    groups = connected(similar_texts(texts, rows))
    copies = rows.select("row_id").join(texts.select(F.col("text_id").alias("row_id")), "row_id", "left_anti")
    surplus = size_checked_broadcast(_stored(copies.union(groups.select("text_id")), "near-surplus"))
    return rows.join(surplus, "row_id", "left_anti").select("document.*")


def near_duplicates_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Groups, copies and links of every document."""
    return near_duplicate_links(spark.read.parquet(f"{src_dir}/documents.parquet"))
