"""Writers of the web-history report tables and the Markdown change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.operators.history import SIGNIFICANT_DISTANCE
from driftlens.operators.reports import category_share, magnitude_overall
from driftlens.sinks.tables import materialize

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write one report table and return a one-row manifest (table folder, rows) read from the files."""
    spark = df.sparkSession
    if fmt == "csv":
        flat = df.select(*[F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("map", "array", "struct") else F.col(f.name) for f in df.schema.fields])
        flat.write.options(**CSV_OPTIONS).csv(path)
        stored = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    else:
        df.write.parquet(path)
        stored = spark.read.parquet(path)
    return stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(path).alias("path"), "rows")


def _f3(x: Column) -> Column:
    """Three decimals of a value already rounded to four (formatting alone would round ties up)."""
    return F.format_string("%.3f", F.rint(x * 1000.0) / 1000.0)


def change_log_lines(changes: DataFrame, top_deltas: Column, generated: datetime | None = None,
                     threshold: float = SIGNIFICANT_DISTANCE) -> DataFrame:
    """The change log as ordered Markdown pieces ``(section, slug, from_ts, text)``.

    Section 0 is the header (generation time, threshold, overall and per-category figures and the
    five largest changes); section 1 holds one entry per significant change ordered by slug and
    earlier time.  The header is built from aggregates of at most a handful of rows.
    """
    spark = changes.sparkSession
    stamp = (generated or datetime.now()).isoformat(timespec="seconds")
    head = spark.createDataFrame(
        [(0, "", "", f"# What changed on the tracked pages\n\nBuilt {stamp}. Lists versions whose text differs from the one before by a distance of {threshold} or more.\n")],
        "section int, slug string, from_ts string, text string",
    )
    overall = magnitude_overall(changes).where(F.col("changes") > 0).select(
        F.lit(0).alias("section"), F.lit("").alias("slug"), F.lit("1").alias("from_ts"),
        F.concat(
            F.lit("\nMagnitude over all listed changes: mean "), _f3(F.col("magnitude_mean")), F.lit(", highest "), _f3(F.col("magnitude_max")),
            F.lit(".\n\n| Category | Changes | Share |\n| --- | ---: | ---: |"),
        ).alias("text"),
    )
    cats = category_share(changes).select(
        F.lit(0).alias("section"), F.lit("").alias("slug"),
        F.concat(F.format_string("2%012d", F.lit(10**11) - F.col("count")), F.col("change_category")).alias("from_ts"),
        F.concat(
            F.lit("| "), F.col("change_category"), F.lit(" | "), F.col("count").cast("string"),
            F.lit(" | "), F.format_string("%.1f", F.col("percentage")), F.lit(" % |"),
        ).alias("text"),
    )
    top = changes.orderBy(F.desc("magnitude_score"), "slug", "from_ts").limit(5)
    top_head = changes.limit(1).select(
        F.lit(0).alias("section"), F.lit("").alias("slug"), F.lit("3").alias("from_ts"),
        F.lit("\nLargest changes:\n\n| Magnitude | Page | From | To |\n| ---: | --- | --- | --- |").alias("text"),
    )
    top_rows = top.select(
        F.lit(0).alias("section"), F.lit("").alias("slug"),
        F.concat(
            F.lit("4"), F.format_string("%06d", F.rint((1.0 - F.col("magnitude_score")) * 100000).cast("long")),
            F.col("slug"), F.col("from_ts"),
        ).alias("from_ts"),
        F.concat(
            F.lit("| "), _f3(F.col("magnitude_score")), F.lit(" | "), F.col("slug"), F.lit(" | "), F.col("from_ts"),
            F.lit(" | "), F.col("to_ts"), F.lit(" |"),
        ).alias("text"),
    )
    detail_head = spark.createDataFrame([(0, "", "5", "\n## All changes by page\n")], head.schema)
    entries = changes.select(
        F.lit(1).alias("section"),
        "slug",
        "from_ts",
        F.concat(
            F.lit("\n### "), F.col("slug"), F.lit(", version of "), F.col("to_ts"),
            F.lit("\n\n"), F.col("change_category"), F.lit(" change since "), F.col("from_ts"), F.lit(": magnitude "), _f3(F.col("magnitude_score")),
            F.lit(", distance "), F.col("cosine_distance").cast("string"),
            F.lit(" (similarity "), _f3(F.col("similarity_score")), F.lit(", length "), _f3(F.col("char_change_ratio")),
            F.lit(", lines "), _f3(F.col("diff_density")), F.lit(", keywords "), _f3(F.col("keyword_intensity")),
            F.lit(", structure "), _f3(F.col("structural_score")), F.lit(")."),
            F.when(F.length(top_deltas) > 0, F.concat(F.lit(" Keywords: "), top_deltas, F.lit("."))).otherwise(F.lit("")),
            F.lit("\n\nBefore: <"), F.col("from_url"), F.lit(">  \nAfter: <"), F.col("to_url"), F.lit(">\n\n```diff\n"),
            F.coalesce(F.col("diff_snippet"), F.lit("")), F.lit("\n```\n"),
        ).alias("text"),
    )
    head = head.withColumn("from_ts", F.lit("0"))
    return head.unionByName(overall).unionByName(cats).unionByName(top_head).unionByName(top_rows).unionByName(
        detail_head
    ).unionByName(entries)


def write_change_log(lines: DataFrame, path: str) -> DataFrame:
    """Write the change log as text, pieces in order across part files; returns the pieces read back."""
    order = ["section", "slug", "from_ts"]
    pieces = materialize(lines, f"{path}.pieces").orderBy(*order)
    pieces.select("text").write.text(path)
    return pieces
