"""Fill-in-the-middle texts, exact clusters and web archives against brute force.

All texts, vectors and pages below are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierforge.llm import centroid_clusters, fill_in_middle, web_archives
from tierforge.session import scratch_path

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


@pytest.mark.parametrize("n", [0, 1, 7, 9, 600])
def test_skip_list_reaches_every_rank(n):
    characters = np.random.default_rng(n).integers(1, 9, n)
    skips = fill_in_middle.SkipList(characters)
    ranks = np.arange(n + 1)
    assert list(skips.characters_before(ranks)) == [0, *np.cumsum(characters)]
    assert len(skips.lanes) > 1 or n <= fill_in_middle.LANE_STEP


def test_middles(spark):
    rng = np.random.default_rng(3)
    signs = [*"ab Z\n<PSM>é漢😀0"]
    texts = ["".join(rng.choice(signs, int(n))) for n in rng.integers(0, 60, 120)]
    texts += [None, "", "a<M>b", "<S", "x", texts[0], "word " * 30_000, "é" * 9000]
    rows = [(i, t, "old", 5) for i, t in enumerate(texts)] + [(None, "no id here", None, None), (3, texts[3], "old", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, made string, cuts int")
    made = fill_in_middle.with_middle_last(docs, "middle")
    got = made.select("*", fill_in_middle.original_text(F.col("middle.output"), F.col("middle.form")).alias("back"))
    seen = set()
    for r in got.collect():
        text, digest = r.text or "", hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draw = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        units = UNIT.findall(text)
        first, last = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:last], units[last:]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90
        form = "plain" if plain else "spm" if draw[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                  "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if plain else (len(prefix), len(middle))
        assert tuple(r.middle) == (len(units), form, *sizes, output)
        assert r.back == text
        seen.add(form)
    assert seen == {"plain", "psm", "spm"} and got.columns[:4] == docs.columns
    assert fill_in_middle.with_middle_last(docs.limit(0), "middle").count() == 0


def _plain_clusters(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    centroids = centroids.copy()
    for number in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        for k in set(cluster.tolist()) if number < rounds else ():
            centroids[k] = vectors[cluster == k].sum(axis=0) // (cluster == k).sum()
    return cluster, squares.min(axis=1), centroids


def test_bounds_skip_distances_but_change_nothing():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(900, 6)) * 40 + rng.integers(0, 5, (900, 1)) * 300).astype(np.int64)
    history = [vectors[:7].copy()]
    cluster, squares, computed = np.full(900, -1), np.zeros((900, 7), np.int64), np.zeros((900, 7), np.int64)
    work = []
    for _ in range(12):
        centroids = history[-1]
        centroid_clusters.assign(vectors, cluster, squares, computed, np.array(history))
        want = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (cluster == want).all()
        work.append((computed == len(history) - 1).sum())
        history.append(np.array([vectors[cluster == k].sum(axis=0) // max(1, (cluster == k).sum())
                                 if (cluster == k).any() else centroids[k] for k in range(7)]))
    assert work[0] == 6300 and sum(work[1:]) < 6300 * 11 / 3


@pytest.mark.parametrize("rounds", [1, 7])
def test_clusters(spark, rounds):
    rng = np.random.default_rng(rounds)
    vectors = [(rng.integers(-3, 4, 3) / 2).tolist() for _ in range(150)]
    vectors += [[1.0, 1.0, 1.0]] * 60
    odd = [None, [1.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [3e38, 0.0, 0.0]]
    rows = [(i, v, "old") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>, cluster string")
    found, centroids = centroid_clusters.cluster_vectors(table, "vec_id", "v", 3, 5, rounds, scale=4)
    whole = np.floor(np.array(vectors) * 4).astype(np.int64)
    first = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    cluster, distance, want = _plain_clusters(whole, whole[first], rounds)
    assert centroids.tolist() == want.tolist()
    assert {tuple(r) for r in found.collect()} == set(zip(range(len(vectors)), cluster.tolist(), distance.tolist()))
    few, centroids = centroid_clusters.cluster_vectors(table.limit(0), "vec_id", "v", 3)
    assert few.count() == 0 and len(centroids) == 0
    few, centroids = centroid_clusters.cluster_vectors(table.where("vec_id < 2"), "vec_id", "v", 3)
    assert few.count() == 2 and len(centroids) == 2


PAGES = [(1, "http://a/ b", "<p>one\r\n\r\n</p>", "x"), (2, None, "same\n", "x"), (5, "http://c", "same\n", "x"),
         (3, "http://d\r\nEvil: 1", None, None), (4, "http://e", "", None), (6, "http://f", "é\r" * 90_000, "x"),
         (7, "http://g", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "x"), (7, "http://g", "twice", None),
         (7, "http://g", "twice", None)]


def test_archives(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, holder string")
    pages.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    monkeypatch.setattr(web_archives, "CHUNK", 700)  # records then span many parts
    root = tmp_path / "out"
    got = web_archives.archived_pages(spark, str(tmp_path), str(root)).collect()
    largest = {}
    for page_id, _, html, _ in PAGES:
        largest[html or ""] = max(page_id, largest.get(html or "", 0))
    want = []
    for page_id, _, html, _ in PAGES:
        data, holder = (html or "").encode(), largest[html or ""]
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     *(("response", None) if holder == page_id else ("revisit", holder))))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    streams = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((root / "streams").glob("*.gz")))
    records = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((root / "records").glob("*.gz")))
    assert records == streams and streams.count(b"\r\nEvil") == 0


def test_one_record_by_offset(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, holder string")
    root = scratch_path(spark, "archives")
    web_archives.write_pages(pages, f"{root}/a", least_bytes=1)
    index = web_archives.normalise_archives(spark, f"{root}/a", f"{root}/b")
    assert index.where("type = 'revisit'").count() == 1
    one = web_archives.read_records(index.where("record_id = '<urn:x-page:5>'"), ahead=0).collect()
    assert [bytes(r.payload) for r in one] == [b"same\n"]
    assert one[0].headers["warc-target-uri"] == "http://c"


def test_broken_archives(spark, tmp_path):
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    whole = gzip.compress(record)
    (tmp_path / "whole.warc.gz").write_bytes(whole)
    index = web_archives.normalise_archives(spark, str(tmp_path), str(tmp_path / "good"))
    assert [(r.offset, r.type) for r in index.collect()] == [(0, None)]
    for number, data in enumerate((whole[:-9], gzip.compress(record[:-6]))):
        broken = tmp_path / str(number)
        broken.mkdir()
        (broken / "short.warc.gz").write_bytes(data)
        with pytest.raises(Exception, match="ends inside"):
            web_archives.normalise_archives(spark, str(broken), str(broken / "out"))


def test_empty_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    root = scratch_path(spark, "archives")
    web_archives.write_pages(pages, f"{root}/a")
    assert web_archives.read_records(web_archives.normalise_archives(spark, f"{root}/a", f"{root}/b")).count() == 0
