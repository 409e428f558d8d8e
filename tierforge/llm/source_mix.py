"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document is first taken as many
whole times as its source's target covers; what is left of the target is a
sample without replacement, in which longer documents have better odds, as they show
a model more context: documents are ranked by their random odds divided
by their inclusion odds and taken in that order until the words are reached.

The cut in that order is found from sums per range of ranks, narrowed three
times, so a source with a third of all documents is never sorted or held in
one task. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.text import free_name
from tierforge.operators.lookup import size_checked_broadcast
from tierforge.session import scratch_path

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
# Ranks are whole numbers of 42 bits, read as three digits of 14.
DIGIT_BITS, DIGITS = 14, 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code-point order, null last, take the weights in turn. A target
    stops at twice its source's size; the excess goes to the others by weight.
    With sources ordered by the level at which they fill up, that level follows
    from running sums. One row per source, so the windows here are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    most = MOST_COPIES * F.col("source_size")
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight)
            .withColumn("level", (total_share * F.sum("source_size").over(everything) - full_before)
                        / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(most.cast("double"), F.col("level") * F.col("weight")))
            .select(*sizes.columns, "target"))


def _rank(share: Column, seed: int, *identity: str) -> Column:
    """Random odds over inclusion odds, as a whole number that keeps their order."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = uniform / (1 - uniform) * (1 - share) / F.nullif(share, F.lit(0.0))
    return F.floor(ratio / (1 + ratio) * float((1 << DIGIT_BITS * DIGITS) - 1)).cast("bigint")


def _cuts(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source the first rank that is not taken: (source, cut).

    Each step sums words per digit within the range found so far and keeps the
    digit in which the target is reached.
    """
    spark = ranked.sparkSession
    found = sources.select("source", F.col("rest").alias("words"), F.lit(0).cast("bigint").alias("prefix"))
    in_order = Window.partitionBy("source").orderBy("digit")
    for level in reversed(range(DIGITS)):
        shift = level * DIGIT_BITS
        side = size_checked_broadcast(found.select(F.struct("source").alias("key"), "words", "prefix"))
        sums = (ranked.join(side, F.struct("source").eqNullSafe(F.col("key"))
                            & (F.shiftright("rank", shift + DIGIT_BITS) == F.col("prefix")))
                .groupBy("source", "words", F.shiftright("rank", shift).alias("digit"))
                .agg(F.sum("size").alias("sum")))
        at = scratch_path(spark, "mix-cuts")
        (sums.withColumn("before", F.sum("sum").over(in_order) - F.col("sum"))
         .where(F.col("before") < F.col("words"))
         .groupBy("source").agg(F.max_by(F.struct(
             (F.col("words") - F.col("before")).alias("words"), F.col("digit").alias("prefix"),
             F.col("sum")), "digit").alias("last"))
         .select("source", "last.*")).write.parquet(at)
        found = spark.read.parquet(at)
    # The last rank is taken if that comes nearer to the target.
    return found.select("source", (F.col("prefix") + (2 * F.col("words") >= F.col("sum")).cast("int"))
                        .alias("cut"))


def with_copies(documents: DataFrame, name: str, seed: int = 0, weight: str | None = None) -> DataFrame:
    """``documents`` with a struct column ``name``: size, source_size, target, copies.

    Needs doc_id, text and source. Size is the number of words; a null text has
    none, and a document without words is never taken. A null source is a
    source of its own. The random part of a document's rank is a hash of its
    id and text, so reruns agree and rows repeated in full go together.

    A document's odds in the sample are in proportion to the column ``weight``; null counts
    as 1, and documents of weight 0 come last. Without it they are in proportion to the
    logarithm of the size, so a text of 1000 words has three times the odds of one of 10.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    identity = ("doc_id", "text")
    favour = (F.greatest(F.coalesce(F.col(weight).cast("double"), F.lit(1.0)), F.lit(0.0)) if weight
              else F.log2(size + F.lit(1.0)))
    at = scratch_path(spark, "mix-sizes")
    (documents.select("source", size.alias("size"), favour.alias("favour"), F.xxhash64(*identity).alias("identity"))
     .where("size > 0").write.parquet(at))
    sized = spark.read.parquet(at)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources_at = scratch_path(spark, "mix-sources")
    (source_targets(documents.select("source").distinct().join(
        sized.groupBy(F.struct("source").alias("key")).agg(
            F.sum("size").alias("n"), F.sum(F.col("size") * F.col("favour")).alias("favoured")),
        F.struct("source").eqNullSafe(F.col("key")), "left")
        .select("source", F.coalesce("n", F.lit(0)).alias("source_size"), "favoured"))
     .withColumn("whole", whole.cast("int"))
     .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
     .withColumn("share", F.col("rest") / F.nullif("favoured", F.lit(0.0)))
     .write.parquet(sources_at))
    sources = spark.read.parquet(sources_at)

    own, key, taken = (free_name(documents, n) for n in ("own_source", "source_key", "sampled_row"))

    def joined(rows: DataFrame, side: DataFrame) -> DataFrame:
        side = size_checked_broadcast(side.select(F.struct("source").alias(key), F.struct("*").alias(own)))
        return rows.join(side, F.struct(rows["source"]).eqNullSafe(F.col(key)), "left")

    def odds(share: Column, favour: Column) -> Column:
        return F.least(F.greatest(F.coalesce(share * favour, F.lit(0.0)), F.lit(1e-12)), F.lit(1.0))

    sampled = sources.where("rest > 0")
    ranked = joined(sized, sampled).where(F.col(own).isNotNull()).select(
        "source", "size", _rank(odds(F.col(f"{own}.share"), F.col("favour")), seed, "identity").alias("rank"))
    cuts = _cuts(ranked, sampled)
    plan = sources.join(cuts.select(F.struct("source").alias("key"), "cut"),
                        F.struct("source").eqNullSafe(F.col("key")), "left").drop("key")
    row, source = F.col(taken), F.col(own)
    rank = _rank(odds(source.share, row.favour), seed, f"{taken}.identity")
    copies = F.when(row.size > 0, source.whole + F.coalesce(rank < source.cut, F.lit(False)).cast("int")).otherwise(0)
    drawn = F.struct(size.alias("size"), favour.alias("favour"), F.xxhash64(*identity).alias("identity"))
    return (joined(documents.withColumn(taken, drawn), plan)
            .withColumn(name, F.struct(row.size.alias("size"), source.source_size.alias("source_size"),
                                       source.target.alias("target"), copies.alias("copies")))
            .drop(taken, key, own))


def mixed(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: every document taken, once per copy, with all its columns."""
    name = free_name(documents, "mix")
    return (with_copies(documents, name, seed)
            .withColumn(name, F.explode(F.array_repeat(F.lit(1), F.col(f"{name}.copies")))).drop(name))


def mix_of_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    documents = spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(documents, "mix").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
