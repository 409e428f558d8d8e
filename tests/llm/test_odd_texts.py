"""Training-text operators on texts and columns that are out of the ordinary.

All names, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tierforge.llm import (language_profiles, lattice_score, quality_rules, secret_ledger, source_mix, surrogates,
                           token_sections, toxicity)


def test_names_of_any_length(spark):
    texts = ["John Smith" + "Ab" * 20_000, "John Smith" + "-Ab" * 20_000 + " left", "John Smith-JonesX", "John SmithX",
             "Mary O'Neil-McLean spoke", "Call John Smith-Jones!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in surrogates.with_surrogates(docs, "key", "n").collect()}
    assert [got[i].n for i in range(6)] == [1, 1, 1, 0, 1, 1]
    assert got[1].text.endswith(" left") and len(got[1].text) < 100
    assert got[2].text.endswith("-JonesX") and got[3].text == texts[3]


def test_more_addresses_than_forms(spark):
    # Of the form x@y.com there are only 676 addresses, and 500 are in use.
    letters = "abcdefghijklmnopqrstuvwxyz"
    used = [f"{a}@{b}.com" for a in letters for b in letters][:500] + [f"+1 22 {n}" for n in range(10, 99)]
    docs = spark.createDataFrame([(i, f"write to {e} now", "x", "y") for i, e in enumerate(used)],
                                 "doc_id int, text string, replaced string, new_text string")
    got = surrogates.with_surrogates(docs, "key", "n").collect()
    new = [r.text.removeprefix("write to ").removesuffix(" now") for r in got]
    assert len(set(new)) == len(used) and not set(new) & set(used)
    assert all(r.n == 1 and (r.replaced, r.new_text) == ("x", "y") for r in got)


def test_long_white_space_has_the_same_tokens():
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b"    ": 257, b" a": 258}
    lines = b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in ranks.items())
    tokenizer, _ = token_sections._encoding(lines)
    for text in ("b" + " " * 250_000 + "a c", "\n" * 120_001 + "a", "a" + " \t" * 60_000, " " * 100_000, ""):
        assert token_sections.encode(tokenizer, text) == tokenizer.encode_ordinary(text)
    tokens = token_sections.encode(tokenizer, "x" + " " * 1_000_001 + "a")
    assert tokens == [ord("x"), *[257] * 250_000, 258]


def test_words_across_pieces_are_counted_whole(monkeypatch):
    text = "Grüße an alle, die früh aufstehen; Σίσυφος " * 3 + "x" * 40
    want = [a.tolist() for a in language_profiles.grams(text)]
    for size in (1, 5, 16):
        monkeypatch.setattr(language_profiles, "PIECE", size)
        assert [a.tolist() for a in language_profiles.grams(text)] == want


def test_languages_by_plain_ranks(spark):
    rng = np.random.default_rng(4)
    words = {"aa": ["alba", "corda", "nalu"], "bb": ["strunz", "krilp", "wert"], "cc": ["ouie", "aeuo", "iou"]}
    rows = [(lang, " ".join(rng.choice(words[lang], 30))) for lang in words for _ in range(5)]
    table = language_profiles.language_profiles(spark.createDataFrame(rows, "lang string, text string"), 12)
    profiles: dict[str, dict] = defaultdict(dict)

    def trigrams(text: str) -> Counter:
        return Counter(f" {w} "[i:i + 3] for w in text.lower().split() for i in range(len(w)))
    for lang in words:
        counts = sum((trigrams(t) for other, t in rows if other == lang), Counter())
        order = sorted(counts, key=lambda g: (-counts[g], [ord(c) if c != " " else 0 for c in g]))
        profiles[lang] = {g: i for i, g in enumerate(order[:12])}
    texts = ["strunz wert corda krilp", "alba iou nalu nalu", "iou ouie", "", None, "123", "zzz"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in language_profiles.with_language(docs, table, "found", 12).collect():
        counts = trigrams(r.text) if r.text and r.text != "123" else Counter()
        order = sorted(counts, key=lambda g: (-counts[g], [ord(c) if c != " " else 0 for c in g]))[:12]
        distance = {lang: sum(abs(p[g] - i) if g in p else 12 for i, g in enumerate(order)) for lang, p in profiles.items()}
        assert r.found.lang == (min(distance, key=lambda lang: (distance[lang], lang)) if order else "und")


def test_odds_of_a_sample_follow_its_weights(spark):
    # Many sources of the same documents: how often each size is taken shows its odds.
    sizes = [2, 9, 30, 120, 400] * 60
    rows = [(s * 1000 + i, "w " * n, f"s{s:03}") for s in range(40) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("__size", F.lit("kept"))
    found = source_mix.with_copies(docs, "mix").select("__size", "source", "mix.*").collect()
    favour = {n: np.log2(n + 1) for n in set(sizes)}
    total = sum(n * favour[n] for n in sizes)
    wanted, taken = Counter(), Counter()
    for r in found:
        left = r.target - r.source_size * int(r.target / r.source_size)
        wanted[r.size] += min(1.0, left / total * favour[r.size])
        taken[r.size] += r.copies - int(r.target / r.source_size)
        assert r["__size"] == "kept"
    for n in favour:
        assert abs(taken[n] - wanted[n]) < 4 * wanted[n] ** 0.5, n
    assert taken[400] > 3 * taken[2]


def test_columns_with_the_names_of_helpers(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three " * 5, "en", "s", "a", "b", "c")],
                                 "doc_id int, text string, lang string, source string, scanned string, blob string, usual string")
    for kept in (quality_rules.keep_good(docs), secret_ledger.mask_secrets(docs, str(tmp_path))):
        assert kept.columns == docs.columns
        assert all((r.scanned, r.blob, r.usual) == ("a", "b", "c") for r in kept.collect())


def test_labels_of_copies_are_averaged(spark):
    rows = [(f"plain text number {i}", 0) for i in range(60)] + [(f"nasty grumblefink {i}", 1) for i in range(40)]
    rows += [("nasty grumblefink 1", 0), ("plain text number 1", 1), ("plain text number 1", 0), ("plain text number 1", 0)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    models = [toxicity.train(labelled.repartition(n)) for n in (1, 5)]
    assert models[0][1] == models[1][1]
    docs = spark.createDataFrame([("nasty grumblefink 99",), ("plain",), (None,)], "text string")
    scores = [r.score for r in toxicity.with_toxicity(docs, *models[0], "score").collect()]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1
    assert toxicity.with_toxicity(docs, *toxicity.train(labelled.limit(0)), "score").count() == 3


def test_nine_languages_have_a_model_each(spark):
    rows = [(lang * 40 + i, f"w{lang}a w{lang}b w{lang}c", f"l{lang}", i == 0) for lang in range(9) for i in range(40)]
    rows.append((999, "rare words", "l9", False))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, held_out boolean")
    _, learned = lattice_score._with_language(docs)
    assert sorted(learned) == [1] + [39] * 9
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice_score.VOCABULARY_FILE), "rb") as file:
        found = lattice_score.score_texts(docs, file.read())
    scores = [r.score for r in found.where("held_out").collect()]
    # All languages are as common, so the ninth is scored like the first.
    assert len(scores) == 9 and max(scores) - min(scores) < 0.05
