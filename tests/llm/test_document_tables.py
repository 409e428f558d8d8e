"""Reports over a whole documents table against plain recounts, and the pipeline from end to end.

All texts, labels and credentials below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tierforge.llm import (decontaminate, language_profiles, lattice_score, near_duplicates, quality_rules,
                           secret_ledger, source_mix, toxicity)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SPELLED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ENDINGS = {"en": ("ing", "th", "ow"), "de": ("ung", "sch", "ein"), "fr": ("eau", "oir", "que")}


def _bucket(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> tuple[str, list[tuple], list[tuple], list[tuple]]:
    """A folder with documents, benchmark and labels, and their rows."""
    rng = np.random.default_rng(11)
    folder = str(tmp_path_factory.mktemp("corpus"))

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choice(list("abdegmnrst"), 2)) + rng.choice(ENDINGS[lang]) for _ in range(n))
    items = [(f"i{k}", text("en", 30)) for k in range(4)] + [("short", "Two Words"), ("none", None), (None, "--")]
    documents, labels = [], []
    for i in range(420):
        lang = list(ENDINGS)[i % 3]
        body, toxic = text(lang, int(rng.integers(20, 60))), int(i % 7 == 0)
        body += f" {'blorpish' if toxic else 'blorpine'}."
        if i % 20 == 1:
            body += "\n" + items[i % 4][1].upper()[:int(rng.integers(20, 150))]
        if i % 20 == 2:
            body = f"é API_key: 'Abcdefgh{i:08d}' deadbeef{i:08d}\ntoken=short AKIA{'Z' * (10 + i % 9)}\n{body}"
        documents.append((i, body, lang if i % 11 else None, ["web", "books", "wiki", None][i % 4]))
        labels.append((i, toxic))
    odd = [None, "", " \n\t", "two words", "two words", "## $$ 12 34\n\n## $$ 12 34", documents[3][1], "é" * 9000]
    documents += [(1000 + i, t, "en", "web") for i, t in enumerate(odd)]
    for name, rows, schema in (("documents", documents, "doc_id long, text string, lang string, source string"),
                               ("benchmark", items, "item_id string, text string"),
                               ("labels", labels, "doc_id long, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, documents, items, labels


def test_contamination_of_all_documents(spark, tables):
    folder, documents, items, _ = tables
    found = {r.doc_id: r for r in decontaminate.contamination_of_documents(spark, folder).collect()}
    phrases = []
    for item_id, text in items:
        words = SPELLED.findall((text or "").lower())
        size = min(13, len(words))
        phrases += [(item_id, words[i:i + size]) for i in range(len(words) - size + 1) if size]
    assert len(found) == len(documents) and any(r.contaminated for r in found.values())
    for doc_id, text, *_ in documents:
        words, hit, ids = SPELLED.findall((text or "").lower()), set(), set()
        for item_id, phrase in phrases:
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    ids.add(item_id)
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(ids), _sha(",".join(sorted(ids))), bool(hit) and 20 * len(hit) >= len(words))


def test_secrets_of_all_documents(spark, tables):
    folder, documents, *_ = tables
    rules = (("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
    found = {r.doc_id: r for r in secret_ledger.secrets_of_documents(spark, folder).collect()}
    assert len(found) == len(documents)
    total: Counter[str] = Counter()
    for doc_id, text, *_ in documents:
        spans = sorted((m.start(), number, m.end(), kind) for number, (kind, pattern, group, least) in enumerate(rules)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        kinds, r = Counter(s[3] for s in spans), found[doc_id]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == _sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}
        total += kinds
    assert min(total[kind] for kind, *_ in rules) > 5


def test_quality_of_all_documents(spark, tables):
    folder, documents, *_ = tables
    found = {r.doc_id: r for r in quality_rules.quality_of_documents(spark, folder).collect()}
    assert len(found) == len(documents)
    for doc_id, text, *_ in documents:
        text, r = text or "", found[doc_id]
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (r.n_words, r.n_symbols, r.n_dup_lines) == (
            len(SPACED.findall(text)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert not r.kept or not r.base_failed


def test_mix_of_all_documents(spark, tables):
    folder, documents, *_ = tables
    found = source_mix.mix_of_documents(spark, folder).collect()
    size = {i: len(SPACED.findall(t or "")) for i, t, *_ in documents}
    source = {i: s for i, _, _, s in documents}
    taken: Counter[str | None] = Counter()
    for r in found:
        assert r["size"] == size[r.doc_id] and r.taken <= 2 * r["size"]
        assert r.source_size == sum(n for i, n in size.items() if source[i] == source[r.doc_id])
        taken[source[r.doc_id]] += r.taken
    for r in found:
        assert abs(taken[source[r.doc_id]] - r.target) <= max(size.values())
    assert sorted(found) == sorted(source_mix.mix_of_documents(spark, folder).collect())


def test_languages_of_held_out_documents(spark, tables):
    folder, documents, *_ = tables
    found = {r.doc_id: r for r in language_profiles.languages_of_documents(spark, folder).collect()}
    asked = [(found[i].lang_pred, lang) for i, _, lang, _ in documents if i < 1000 and lang and _bucket(i, 5) == 0]
    assert len(asked) > 50 and np.mean([a == b for a, b in asked]) > 0.95
    for doc_id, text, *_ in documents:
        r = found[doc_id]
        assert r.held_out == (_bucket(doc_id, 5) == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_toxicity_of_held_out_documents(spark, tables, tmp_path):
    folder, documents, _, labels = tables
    found = {r.doc_id: r for r in toxicity.toxicity_of_documents(spark, folder).collect()}
    for doc_id, *_ in documents:
        r = found[doc_id]
        assert r.held_out == (_bucket(doc_id, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    asked = [(found[i].predicted, toxic) for i, toxic in labels if found[i].held_out]
    assert len(asked) > 50 and all(a == b for a, b in asked)
    # Labels of held-out documents change nothing.
    other = [(i, 1 - toxic if found[i].held_out else toxic) for i, toxic in labels]
    spark.createDataFrame(other, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r for r in toxicity.toxicity_of_documents(spark, str(tmp_path)).collect()} == found


def test_text_scores_of_all_documents(spark, tables):
    folder, documents, *_ = tables
    words = {i: [*SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, *_ in documents}
    uses = Counter(w for i, own in words.items() if _bucket(i, 10) for w in own)
    n = sum(uses.values())
    found = lattice_score.scores_of_documents(spark, folder).collect()
    assert len(found) == len(documents)
    for r in found:
        own = words[r.doc_id]
        base = sum(np.log10((uses[w] + 0.1) / (n + 0.1 * (len(uses) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            _bucket(r.doc_id, 10) == 0, len(own), sum(uses[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_near_duplicates_just_above_the_threshold(spark):
    rng = np.random.default_rng(12)
    texts = []
    for _ in range(300):  # a text and one with a few words changed: similarities from 0.7 to 0.95
        words = [f"w{n}" for n in rng.integers(0, 10**6, 200)]
        changed = list(words)
        for at in rng.choice(200, rng.integers(1, 8), replace=False):
            changed[at] = "new"
        texts += [" ".join(words), " ".join(changed)]
    near = set()
    for i in range(0, len(texts), 2):
        a, b = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (texts[i].split(), texts[i + 1].split()))
        if len(a & b) >= 0.8 * len(a | b):
            near |= {i, i + 1}
    found = near_duplicates.near_duplicate_links(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    linked = {r.doc_id for r in found.collect() if r.n_links}
    assert 100 < len(near) < len(texts) and linked <= near and len(linked) >= 0.99 * len(near)


@pytest.mark.parametrize("bound", ["BUCKET_BYTES", "GROUP_PARTS"])
def test_long_texts_and_large_groups_are_dealt_out(spark, monkeypatch, bound):
    monkeypatch.setattr(near_duplicates, bound, {"BUCKET_BYTES": 4000, "GROUP_PARTS": 3}[bound])
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1:]])) for i in range(30)] + [(30, "w1 w2"), (31, None)]
    found = near_duplicates.near_duplicate_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in found} == {
        *((i, 0, 29) for i in range(30)), (30, 30, 0), (31, 31, 0)}


def test_groups_are_whole_however_they_are_linked(spark):
    rng = np.random.default_rng(13)
    order = rng.permutation(500).tolist()
    # A chain in random order, a star around its largest text, random links, and a lone pair.
    edges = [*zip(order[:200], order[1:200], strict=False), *((1000, 600 + i) for i in range(99)), (2001, 2000),
             *((int(a), int(b)) for a, b in rng.integers(3000, 3100, (70, 2)))]
    parent = {n: n for edge in edges for n in edge}

    def root(n: int) -> int:
        return n if parent[n] == n else root(parent[n])
    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    links = spark.createDataFrame(edges, "text_id long, tied_to long")
    assert {tuple(r) for r in near_duplicates.connected(links).collect()} == {
        (n, root(n)) for n in parent if root(n) != n}


def test_pipeline_from_documents_to_mix(spark, tmp_path):
    rng = np.random.default_rng(14)

    def text(n: int = 80) -> str:
        return " ".join("".join(rng.choice(list("abdegimnorstu"), 5)) for _ in range(n))
    item, twice = text(20), text().split()
    clean = {i: text() for i in range(60)}
    rows = clean | {100: " ".join(twice), 101: " ".join([*twice[:-1], "changed"]), 102: " ".join(twice),
                    200: f"{text(40)} {item}", 300: f"{text()} password = Abcdefgh12345678", 400: "too short",
                    401: "again and again we say " * 30, 402: None}
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), 7) for i, t in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, kept int"
                          ).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
    found = mixed.collect()
    copies = Counter(r.doc_id for r in found)
    # One source: its target is one and a half times its size, so every document left is taken once or twice.
    assert set(copies) - {100, 101, 102} == {*clean, 300} and len(set(copies) & {100, 101, 102}) == 1
    assert set(copies.values()) == {1, 2}
    for r in found:
        want = rows[r.doc_id].replace("password = Abcdefgh12345678", "[secret]")
        assert (r.text, r.n_chars, r.kept) == (want, len(want), 7)
