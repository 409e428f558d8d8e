"""Secret scans that never look at the same text twice.

Texts are addressed by content: every version of a document, under whatever
path, is one blob named by its SHA-256. A ledger table says which blobs were
scanned with which version of which rule and what was found. A scan reads only
pairs of blob and rule version that the ledger lacks, adds them to it, and
joins the findings back to every document that holds the blob. Everything is
built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.text import free_name
from tierforge.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters; change ``version`` with the pattern."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key reaches to its END line. Without one it ends with the last line of
# base64: long ones, then perhaps a short one. Line ends may be written as \n.
_GAP = r"""(?:[\s>#*"',+]|\\[nr])"""
_PRIVATE_KEY = (r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----"
                r"(?:(?:[^-]++|-(?!----))*+-----END \1-----"
                rf"|(?:{_GAP}*+(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+"
                rf"(?:{_GAP}*+[A-Za-z0-9+/=]{{16,}}+)++"
                rf"(?:{_GAP}++[A-Za-z0-9+/=]++(?=\s*+(?:$|[\"'\\]|-----END)|\x20*+[\r\n]))?+|)")
# Names in which more follows the telling word, as in secret_access_key, and other keys.
_LONG_NAME = (r"(?:(?i:password|passwd|secret|token|api_?key)(?:[_.-]|[A-Z]|key)[A-Za-z0-9_.-]{0,60}"
              r"|(?i:access|account|api|auth|encryption|master|private|signing)[_.-]?(?i:key)[A-Za-z0-9_.-]{0,60})")

# Names given to values that look secret, and the public formats of common credentials.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=12),
    Rule("access", "AKIA[A-Z0-9]+", least=18),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("long_name", _LONG_NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=1, least=12),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret]"

_LEDGER = "blob string, rules array<string>, findings array<struct<start:int,rule:int,end:int,kind:string>>"


def _content(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _matches(rule: Rule, number: int) -> Column:
    """For each match of the rule: characters since the last match, its length, and if it counts."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all("text", pattern, F.lit(0))
    values = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else hits
    zipped = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), hits.alias("hit"),
                          values.alias("value"))
    found = F.transform(F.slice(zipped, 1, F.size(hits)), lambda m: F.struct(
        F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"),
        F.char_length(m.gap).alias("gap"), F.char_length(m.hit).alias("length"),
        (F.char_length(m.value) >= rule.least).alias("counts")))
    wanted = F.array_contains("todo", rule.name) & F.col("text").rlike(rule.pattern)
    return F.when(wanted, found).otherwise(F.array().cast(
        "array<struct<rule:int,kind:string,gap:int,length:int,counts:boolean>>"))


def scan_new(documents: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date with ``documents``; return it.

    One append holds both what was scanned and what was found, so a scan that
    is stopped leaves no trace and is simply run again.
    """
    spark = documents.sparkSession
    empty = spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in (
        f.split(" ", 1) for f in _LEDGER.split(", "))])
    empty.write.mode("append").parquet(ledger_path)
    seen = (spark.read.parquet(ledger_path).groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen")))
    names = F.array(*[F.lit(r.name) for r in rules])
    text = _content(F.col("text"))
    todo = (documents.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
            .dropDuplicates(["blob"]).join(seen, "blob", "left")
            .withColumn("todo", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0))
    # A match starts after all gaps and matches before it.
    in_order = Window.partitionBy("blob", "rule").orderBy("place")
    matches = F.concat(*[_matches(r, i) for i, r in enumerate(rules)])
    found = (todo.select("blob", "todo", F.posexplode_outer(matches).alias("place", "match"))
             .select("blob", "todo", "place", "match.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order).cast("int")))
    finding = F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end", "kind")
    (found.groupBy("blob", F.col("todo").alias("rules"))
     .agg(F.sort_array(F.collect_list(F.when(F.col("counts"), finding))).alias("findings"))
     .write.mode("append").parquet(ledger_path))
    return spark.read.parquet(ledger_path)


def findings_of(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, findings) of the blobs in which the current version of some rule found something."""
    current = F.array(*[F.lit(r.name) for r in rules])
    # Rows of an older version of a rule stay in the ledger; what it found no longer holds.
    kinds = F.transform(F.array_intersect("rules", current), lambda name: F.substring_index(name, "@", 1))
    return (ledger.where(F.size("findings") > 0)
            .withColumn("findings", F.filter("findings", lambda f: F.array_contains(kinds, f.kind)))
            .where(F.size("findings") > 0)
            .groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("findings"))))
                                 .alias("findings")))


def with_secrets(documents: DataFrame, name: str, ledger_path: str) -> DataFrame:
    """``documents`` with a column ``name``: the findings in its text, by start; null if none.

    Only the column text is needed. A null text is an empty one. Copies and
    repeated rows share one blob and one scan. Starts and ends are code points.
    """
    found = findings_of(scan_new(documents.select("text"), ledger_path))
    blob, scanned = free_name(documents, "blob"), free_name(documents, "scanned")
    return (documents.withColumn(blob, F.sha2(_content(F.col("text")), 256))
            .join(found.select(F.col("blob").alias(scanned), F.col("findings").alias(name)),
                  F.col(blob) == F.col(scanned), "left").drop(blob, scanned))


def mask_secrets(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """All documents, every secret in their texts replaced by a mask; other columns stay."""
    name = free_name(documents, "secrets")
    path = ledger_path or scratch_path(documents.sparkSession, "secret-ledger")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, finding: Column) -> Column:
        fresh = F.when(finding.start >= done.at, F.concat(
            F.substring("text", done.at + 1, finding.start - done.at), F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(done.at, finding.end).alias("at"), F.concat(done.out, fresh).alias("out"))

    masked = F.aggregate(name, start, cut, lambda done: F.concat(
        done.out, F.substring("text", done.at + 1, F.char_length("text"))))
    return (with_secrets(documents, name, path)
            .withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(masked)).drop(name))


def _of_kinds(findings: str, *kinds: str) -> Column:
    return F.filter(findings, lambda f: f.kind.isin(*kinds))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def secrets_of_documents(spark: SparkSession, src_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets found in every document; a new ledger is begun unless one is named."""
    documents = spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, "found", ledger_path or scratch_path(spark, "secret-ledger"))
    found = found.select("doc_id", F.coalesce("found", F.array().cast(
        "array<struct<start:int,rule:int,end:int,kind:string>>")).alias("found"))
    base = _of_kinds("found", *BASE_KINDS)
    return found.select(
        "doc_id",
        *[F.size(_of_kinds("found", k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
