"""Secret scanning with a ledger of what has been scanned.

Every version of every document is addressed by the SHA-256 of its text (a blob).  The ledger lists
which blob was scanned with which version of which rule; a run scans only pairs that are new to it,
each blob once however many documents carry it, and joins the findings back to all of them.  Findings
are kept beside the ledger, so those of earlier runs count for blobs that are not scanned again.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.llm.storage import free_name, stored


@dataclass(frozen=True)
class Rule:
    """A pattern to report; a match counts if capture ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


# A private key runs to its END line.  Where that is missing, it runs over header lines and base64:
# long pieces anywhere, short ones if they end a line.  Line breaks may be escaped, lines quoted.
_BREAK = r"""(?:[\s>#*|"',;]|\\[nrt]?)*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+)*+"
    rf"""(?:{_BREAK}(?:[A-Za-z0-9+/=]{{24,}}+|[A-Za-z0-9+/=]++(?=[\x20\t]*(?:[\r\n\\"']|\z))))*+)"""
)

RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Runs are maximal, so the least length can stand in the pattern itself.
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", 2, PRIVATE_KEY, 0, 1),
)


LEDGER = "blob string, kind string, version int"
FINDINGS = "blob string, kind string, version int, start long, end long"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings and ledger rows of every blob and rule version that ``ledger`` does not list yet.

    ``ledger`` has (blob, kind, version).  Findings are (blob, kind, version, rank, start, end) with code
    points, end exclusive, leftmost and non-overlapping per rule; ``rank`` is the rule's place in
    ``rules``.  A null text is the empty blob.
    """
    blobs = documents.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    todo = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).cast("int").alias("version")) for r in rules])
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", F.col("version").cast("int").alias("version"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("todo", F.array_except(todo, F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>"))))
        blobs = blobs.where(F.size("todo") > 0).groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    else:
        blobs = blobs.groupBy("blob").agg(F.first("text").alias("text")).withColumn("todo", todo)

    scans = F.array(*[
        F.when(F.array_contains(F.col("todo.kind"), r.kind), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).cast("int").alias("version"), F.lit(rank).alias("rank"), _parts(F.col("text"), r).alias("parts")
        )) for rank, r in enumerate(rules)
    ])
    found = blobs.select("blob", F.explode(F.filter(scans, lambda x: F.size(x["parts"]) > 0)).alias("scan")).select(
        "blob", "scan.kind", "scan.version", "scan.rank", F.posexplode("scan.parts").alias("at", "part")
    )
    # A match starts after all text between matches and all matches before it.
    before = Window.partitionBy("blob", "rank").orderBy("at")
    findings = found.withColumn("end", F.sum(F.col("part.gap") + F.col("part.size")).over(before)).where("part.counts").select(
        "blob", "kind", "version", "rank", (F.col("end") - F.col("part.size")).alias("start"), "end"
    )
    return findings, blobs.select("blob", F.explode("todo").alias("rule")).select("blob", "rule.*")


def scan_new(documents: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of all runs that used ``folder``, after scanning what is new in ``documents``.

    ``folder`` keeps the ledger and the findings, and is made by the first run.  Findings are written
    before the ledger lists their blobs: a run that fails in between scans them again, and its
    repeated findings count once.  Findings of outdated rule versions are left out.
    """
    spark = documents.sparkSession
    for name, schema in (("ledger", LEDGER), ("findings", FINDINGS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{folder}/{name}")
    found, scanned = scan(documents, spark.read.schema(LEDGER).parquet(f"{folder}/ledger"), rules)
    found.drop("rank").write.mode("append").parquet(f"{folder}/findings")
    scanned.write.mode("append").parquet(f"{folder}/ledger")
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).cast("int").alias("version")) for r in rules])
    rank = F.array_position(current, F.struct("kind", "version")).cast("int") - 1
    known = spark.read.schema(FINDINGS).parquet(f"{folder}/findings").distinct()
    return known.withColumn("rank", rank).where("rank >= 0").select("blob", "kind", "version", "rank", "start", "end")


def _parts(text: Column, rule: Rule) -> Column:
    """Per match: length of the text since the last match, length of the match, whether it counts."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def part(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return F.struct(F.length(gap).cast("long").alias("gap"), F.length(match).cast("long").alias("size"), (F.length(value) >= rule.least).alias("counts"))

    pairs = F.transform(F.array(matches), lambda m: F.when(F.size(m) > 0, F.zip_with(
        m, F.slice(F.split(text, rule.pattern), 1, F.size(m)), part
    )))
    return pairs[0]


def spans_by_document(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Each row's doc_id with its blob and ``spans``, an array of (start, rank, kind, end) in order.

    ``spans`` is empty where nothing was found.  Repeated rows each get their row.
    """
    spans = findings.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    return documents.select("doc_id", blob_id(F.col("text")).alias("blob")).join(spans, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    )


def redact(documents: DataFrame, findings: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every found span of ``text`` replaced by ``mask``; all columns are kept."""
    blob, found = free_name(documents, "blob"), free_name(documents, "spans")
    spans = stored(findings, "secret-scan").groupBy(F.col("blob").alias(blob)).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias(found))
    text, start = F.col("text"), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def upto(done: Column, span: Column) -> Column:
        """The text so far, with what lies between the last span and this one; overlapping spans share a mask."""
        gap = F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int")), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], gap).otherwise(done["out"]).alias("out"))

    clean = F.aggregate(found, start, upto, lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    joined = documents.withColumn(blob, blob_id(text)).join(spans, blob, "left")
    return joined.withColumn("text", F.when(F.col(found).isNull(), text).otherwise(clean)).select(*[F.col(f"`{c}`") for c in documents.columns])
