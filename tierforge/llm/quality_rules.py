"""Quality filter whose cutoffs follow each language and source.

Every text gets a few signals (symbols, capitals, repeated lines, word
length). Their distribution is sketched per language and source with
mergeable KLL quantile sketches; a document is rejected when a signal lies
far outside what is usual for its own group. What is usual is read from the
lower half of the sketch, which junk does not reach until it is half of the
group, and a source may not stray far from its language. The smaller a group is,
the more its cutoffs lean on the merged sketch of its language, and those of a
small language on that of the whole table.
Fixed rules reject only texts that are too short or mostly repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.text import (NEWLINES, SPACES, blocks, byte_set, free_name, per_document,
                                repeated)
from tierforge.operators.lookup import size_checked_broadcast
from tierforge.session import scratch_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Signal -> least spread. A value is usual up to the median plus SPREADS times
# the spread: the distance from the 20th percentile to the median.
RULES = {
    "symbol_share": 0.0025,
    "capital_share": 0.01,
    "exclaim_share": 0.0015,
    "repeated_line_share": 0.02,
    "word_length": 0.1,
}
SPREADS = 20.0
# A source's cutoff lies at most so many times SPREADS above its language's median.
SOURCE_SPREADS = 1.5
# Characters left out of the mean word length: one link makes no text unusual.
ONE_LONG_WORD = 40
# A group of so many documents counts as much as the wider one it belongs to.
EVEN_GROUP = 100

SIGNALS_TYPE = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
                "n_repeat_words:bigint,n_lines:bigint,n_capitals:bigint,n_exclaims:bigint>")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = byte_set((0x41, 0x5A))
_EXCLAIMS = byte_set((0x21, 0x21))


def measure(texts: pa.Array) -> pa.Array:
    """The signals of each text; a null text counts as empty."""
    parts = []
    for block in blocks(texts):
        n = len(block)
        is_word = ~SPACES[block.data]
        words = block.runs(~SPACES)
        lines = block.runs(~NEWLINES)
        word_bytes = np.concatenate(([0], np.cumsum(is_word, dtype=np.int64)))
        spoken = word_bytes[lines.end] > word_bytes[lines.start]
        doc, key = lines.doc[spoken], lines.hash[spoken]
        distinct = np.unique(per_document(key, doc), return_index=True)[1]
        n_lines = np.bincount(doc, minlength=n)

        at, window = words.windows(REPEAT_WINDOW)
        again = at[repeated(per_document(window, words.doc[at]))]
        cover = np.zeros(len(words.start) + REPEAT_WINDOW + 1, np.int64)
        cover[again] += 1
        cover[again + REPEAT_WINDOW] -= 1
        covered = np.concatenate(([0], np.cumsum(np.cumsum(cover)[:len(words.start)] > 0)))
        parts.append(np.column_stack([
            np.diff(words.first),
            block.count(is_word & ((block.data & 0xC0) != 0x80)),
            block.count(_SYMBOLS[block.data]),
            n_lines - np.bincount(doc[distinct], minlength=n),
            np.diff(covered[words.first]),
            n_lines,
            block.count(_CAPITALS[block.data]),
            block.count(_EXCLAIMS[block.data]),
        ]))
    table = np.concatenate(parts) if parts else np.zeros((0, 8), np.int64)
    names = [f.split(":")[0] for f in SIGNALS_TYPE[len("struct<"):-1].split(",")]
    return pa.StructArray.from_arrays(
        [pa.array(table[:, i], pa.int64()) for i in range(table.shape[1])], names=names)


def _measured(text: Column) -> Column:
    # Not deterministic to the optimizer, so that a filter does not run it twice.
    return F.arrow_udf(measure, SIGNALS_TYPE).asNondeterministic()(text.cast("binary"))


def _values(signals: str) -> dict[str, Column]:
    s = F.col(signals)
    chars = F.greatest(s.word_chars, F.lit(1))
    return {
        "symbol_share": s.n_symbols / chars,
        "capital_share": s.n_capitals / chars,
        "exclaim_share": s.n_exclaims / chars,
        "repeated_line_share": s.n_dup_lines / F.greatest(s.n_lines, F.lit(1)),
        "word_length": s.word_chars / F.greatest(s.n_words, F.lit(1)),
    }


def _failed_fixed_rules(signals: str) -> Column:
    s = F.col(signals)
    return (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEATED_PERCENT * s.n_words)


def _usual(sketch: Column, least: float, times: float = 1.0) -> Column:
    """The median plus ``times`` SPREADS of the sketched values."""
    median, low = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.2))
    return median + times * SPREADS * F.greatest(median - low, F.lit(least))


def _blended(group: str, own: Column, wider: Column) -> Column:
    """The cutoff of a group, drawn to that of the wider group the fewer documents it has."""
    n = F.col(f"{group}.n")
    return (n * own + EVEN_GROUP * wider) / (n + EVEN_GROUP)


def thresholds(measured: DataFrame, signals: str) -> DataFrame:
    """Largest usual value of each signal, one row per language and source.

    One partial aggregate per group builds the sketches, so a source with a
    third of all rows costs no more than the others; the sketches of a
    language and of the whole table are merged from those of the groups.
    Sketches are randomised, so the result is written down once and read back.
    """
    spark = measured.sparkSession
    values = _values(signals)
    groups = (measured.where(~_failed_fixed_rules(signals))
              .groupBy("lang", "source")
              .agg(F.count("*").alias("n"),
                   *[F.kll_sketch_agg_double(v).alias(k) for k, v in values.items()]))
    merged = [F.kll_merge_agg_double(k).alias(k) for k in RULES]
    groups_at = scratch_path(spark, "quality-sketches")
    groups.write.parquet(groups_at)
    groups = spark.read.parquet(groups_at)
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    whole = groups.agg(F.sum("n").alias("n"), *merged)

    g, lang, all_ = groups.alias("g"), by_lang.alias("l"), whole.alias("a")
    chosen = (g.join(lang, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(all_)))
    out = [F.col("g.lang").alias("lang"), F.col("g.source").alias("source")]
    for name, least in RULES.items():
        def wide(times: float) -> Column:
            return _blended("l", _usual(F.col(f"l.{name}"), least, times), _usual(F.col(f"a.{name}"), least, times))
        own = _blended("g", _usual(F.col(f"g.{name}"), least), wide(1.0))
        out.append(F.least(own, wide(SOURCE_SPREADS)).alias(name))
    at = scratch_path(spark, "quality-thresholds")
    chosen.select(*out).write.parquet(at)
    return spark.read.parquet(at)


def _judged(measured: DataFrame, signals: str, verdict: str) -> DataFrame:
    """``measured`` with the verdict column: null-safe join with its group's thresholds."""
    group, usual = free_name(measured, "group"), free_name(measured, "usual")
    limits = size_checked_broadcast(thresholds(measured, signals).select(
        F.struct("lang", "source").alias(group), F.struct(*RULES).alias(usual)))
    values = _values(signals)
    values["word_length"] -= ONE_LONG_WORD / F.greatest(F.col(signals).n_words, F.lit(1))
    unusual = F.lit(False)
    for name in RULES:
        unusual = unusual | F.coalesce(values[name] > F.col(f"{usual}.{name}"), F.lit(False))
    base_failed = _failed_fixed_rules(signals)
    return (measured.join(limits, F.struct("lang", "source").eqNullSafe(F.col(group)), "left")
            .withColumn(verdict, F.struct(base_failed.alias("base_failed"),
                                          (~base_failed & ~unusual).alias("kept")))
            .drop(group, usual))


def score_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its signals, ``base_failed`` and the verdict ``kept``.

    Needs columns doc_id, text, lang and source; others are ignored. A null
    text is an empty one and is rejected; a null language or source is a
    group of its own. Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    at = scratch_path(spark, "quality-signals")
    (documents.select("doc_id", "lang", "source", _measured(F.col("text")).alias("signals"))
     .write.parquet(at))
    judged = _judged(spark.read.parquet(at), "signals", "verdict")
    return judged.select("doc_id", "signals.*", "verdict.*")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the quality rules accept, with all their columns.

    Documents are written down with their signals, so that every text is measured once.
    """
    signals = free_name(documents, "quality_signals")
    verdict = free_name(documents, "quality_verdict")
    at = scratch_path(documents.sparkSession, "quality-measured")
    documents.withColumn(signals, _measured(F.col("text"))).write.parquet(at)
    return (_judged(documents.sparkSession.read.parquet(at), signals, verdict).where(F.col(f"{verdict}.kept"))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))


def quality_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    return score_quality(spark.read.parquet(f"{src_dir}/documents.parquet"))
