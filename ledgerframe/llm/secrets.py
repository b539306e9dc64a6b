"""Secret scanning of text versions with a ledger of scanned contents.

Every version of every text is addressed by the SHA-256 of its content.  A
ledger keeps which contents were scanned by which rule version and what was
found, so a later run scans new contents and new rules only.  Findings join
back to every version that holds the content.  All work is in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from ledgerframe.session import Workspace


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches, left to right without overlap, are secrets if ``group`` is long enough."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: What stands between the lines of a key; line ends may be written as \n.
_GAP = r"(?:\s|\\[nr]|[\"'])*+"
#: A private key up to its matching END line.  Without one, up to the end of the header and base64 lines
#: that follow, of which the last may be short.
_PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END \1PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    rf"(?:{_GAP}[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[\r\n\\\"']|\z)))?+)?+)")
RULES = BASE_RULES + (
    Rule("pem", _PRIVATE_KEY, version=2),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)
_LEDGER = "blob binary, rules array<string>, spans array<struct<start: int, end: int, rule: string>>"


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Each match as its length, the length of the text before it since the last one, and its verdict."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    matched = F.regexp_extract_all(text, pattern, F.lit(0)) if rule.group else values
    each = F.zip_with(
        F.zip_with(F.slice(gaps, 1, F.size(matched)), matched,
                   lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
        values, lambda m, v: F.struct(F.lit(number).alias("rule"), m["gap"].alias("gap"), m["size"].alias("size"),
                                      (F.length(v) >= rule.least).alias("holds")))
    return F.when(F.regexp_like(text, pattern), each).otherwise(F.array().cast(
        "array<struct<rule: int, gap: int, size: int, holds: boolean>>"))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def content(text_col: str) -> Column:
    """The address of a text: its SHA-256; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))


def scan_new_contents(versions: DataFrame, text_col: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan contents of ``versions`` that ``ledger`` lacks for some rule version, and append the findings.

    Each content is scanned once however many versions hold it.  A ledger row
    is written with all its findings, so a run that stops can be repeated.
    """
    spark = versions.sparkSession
    asked = F.array(*[F.lit(r.key) for r in rules])
    seen = (_read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob")
            .agg(F.collect_set("rule").alias("seen")))
    texts = (versions.select(content(text_col).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    fresh = (texts.join(seen, "blob", "left")
             .withColumn("rules", F.array_except(asked, F.coalesce("seen", F.array().cast("array<string>"))))
             .where(F.size("rules") > 0))
    found = F.concat(*[F.when(F.array_contains("rules", r.key), _matches(F.col("text"), i, r)).otherwise(
        F.array().cast("array<struct<rule: int, gap: int, size: int, holds: boolean>>")) for i, r in enumerate(rules)])
    each = fresh.select("blob", "rules", F.posexplode_outer(found).alias("at", "m")).select("blob", "rules", "at", "m.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("at"))
    span = F.when(F.col("holds"), F.struct(
        (F.col("end") - F.col("size")).cast("int").alias("start"), F.col("end").cast("int").alias("end"),
        F.get(asked, F.col("rule")).alias("rule")))
    (each.withColumn("end", end).groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(span).alias("spans"))
     .write.mode("append").parquet(ledger))


def scan_versions(versions: DataFrame, text_col: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``spans``: the secrets in each text, by start and then in the order of ``rules``.

    A span has ``start`` and ``end`` (code points, end exclusive) and the
    rule's name.  Null and empty texts have an empty list.  An existing column
    named ``spans`` is replaced.
    """
    scan_new_contents(versions, text_col, ledger, rules)
    keys = F.array(*[F.lit(r.key) for r in rules])
    names = [r.name for r in rules]
    kept = _read_ledger(versions.sparkSession, ledger).where(F.arrays_overlap("rules", keys) & (F.size("spans") > 0))
    # Older ledger rows name the rule alone; its version is then the one that the row was scanned by.
    rank = F.coalesce(*[F.when((F.col("s.rule") == r.key) | (F.col("s.rule") == r.name) & F.array_contains("rules", r.key),
                               F.lit(names.index(r.name))) for r in rules])
    current = (kept.select("blob", "rules", F.explode("spans").alias("s")).withColumn("rank", rank)
               .where(F.col("rank").isNotNull())
               .groupBy(F.col("blob").alias("_blob"))
               .agg(F.sort_array(F.collect_set(F.struct(
                   F.col("s.start"), F.col("rank"), F.col("s.end"),
                   F.get(F.array(*map(F.lit, names)), F.col("rank")).alias("rule")))).alias("_found")))
    spans = F.transform(F.coalesce("_found", F.array().cast(
        "array<struct<start: int, rank: int, end: int, rule: string>>")),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rule"].alias("rule")))
    return (versions.withColumn("_blob", content(text_col)).join(current, "_blob", "left")
            .withColumn("spans", spans).drop("_blob", "_found"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that spans cover replaced by ``mark``; unchanged without spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] >= acc["at"], F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
        .otherwise(acc["out"]).alias("out")))
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)


def spans_text(spans: Column) -> Column:
    """Spans as ``rule:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with counts and a digest of the three base rules."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan_versions(docs, "text", Workspace(spark, "secrets").path("ledger")).select("doc_id", "spans")
    of = lambda name: F.size(F.filter("spans", lambda s: s["rule"] == name)).cast("long")
    base = F.filter("spans", lambda s: s["rule"].isin([r.name for r in BASE_RULES]))
    return found.select("doc_id", *[of(r.name).alias(f"n_{r.name}") for r in BASE_RULES],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
