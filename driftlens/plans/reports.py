"""Publishing jobs of the web-history study: the index export, the report tables and the change log.

The pair report feeds every table, so it is computed once and written; the other tables are
derived from the stored copy instead of recomputing diffs and distances.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.keywords import Lexicon
from driftlens.functions.text import char_length, text_hash
from driftlens.functions.times import DEFAULT_ZONE, capture_instant, capture_local
from driftlens.operators import history as H
from driftlens.operators import reports as R
from driftlens.session import run_dir
from driftlens.sinks.index import INDEX_COLUMNS, artifact_paths, read_index_csv, write_index_csv
from driftlens.sinks.reports import change_log_lines, write_change_log, write_table
from driftlens.sources import tables as T


def index_of_texts(snapshots: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Index rows of stored snapshot texts (text present, 14-digit time), repeats kept."""
    rows = H.index_rows(snapshots)
    html_path, text_path = artifact_paths(F.col("slug"), F.col("timestamp"))
    empty = F.create_map().cast("map<string,string>")
    return rows.select(
        "path",
        "slug",
        "timestamp",
        "archive_url",
        html_path.alias("html_path"),
        text_path.alias("text_path"),
        text_hash(F.col("text")).alias("text_hash"),
        char_length(F.col("text")).alias("chars"),
        F.coalesce(F.col("taglines"), empty).alias("taglines"),
        capture_instant(F.col("timestamp")).alias("dt_utc"),
        capture_local(F.col("timestamp"), zone).alias("dt_local"),
    )


def index_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the index of stored texts as UTF-8 CSV with a header and return the rows read back."""
    path = (out or run_dir(spark, "index_export")) + "/index"
    write_index_csv(index_of_texts(T.snapshot_texts(spark, folder)), path)
    return read_index_csv(spark, path).select(*INDEX_COLUMNS)


def _stored_report(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, Lexicon]:
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    H.pair_report(T.snapshot_texts(spark, folder), lex).write.parquet(f"{out}/_pairs")
    return spark.read.parquet(f"{out}/_pairs"), lex


def report_tables(spark: SparkSession, folder: str, out: str, fmt: str = "parquet", threshold: float = H.SIGNIFICANT_DISTANCE) -> DataFrame:
    """Write the five report tables below ``out``; the magnitude tables only when changes exist.

    A change counts if its rounded distance reaches ``threshold``, here and in the other reports.
    Returns a manifest: table, path and row count of every table written.
    """
    report, lex = _stored_report(spark, folder, out)
    sig = H.significant(report, threshold)
    from driftlens.plans.texts import keyword_trend_rows

    tables = {
        "diffs": H.with_delta_columns(report, lex),
        "changes": H.with_delta_columns(sig, lex),
        "keyword_trends": keyword_trend_rows(spark, folder),
    }
    if not sig.isEmpty():
        tables["magnitude_timeseries"] = R.magnitude_timeseries(sig)
        tables["magnitude_monthly"] = R.magnitude_monthly(sig)
    manifest = None
    for name, df in tables.items():
        m = write_table(df, f"{out}/{name}", fmt).select(F.lit(name).alias("table"), "path", "rows")
        manifest = m if manifest is None else manifest.unionByName(m)
    return manifest


def report_export(spark: SparkSession, folder: str, out: str | None = None, threshold: float = H.SIGNIFICANT_DISTANCE) -> DataFrame:
    """Write the five web-history report tables as CSV; returns the manifest."""
    return report_tables(spark, folder, out or run_dir(spark, "report_export"), "csv", threshold)


def change_log(
    spark: SparkSession, folder: str, out: str | None = None, generated: datetime | None = None, threshold: float = H.SIGNIFICANT_DISTANCE
) -> DataFrame:
    """Write the Markdown change log and return its pieces in document order."""
    out = out or run_dir(spark, "change_log")
    report, lex = _stored_report(spark, folder, out)
    sig = H.significant(report, threshold)
    lines = change_log_lines(sig, H.top_delta_text(F.col("deltas"), lex), generated, threshold)
    return write_change_log(lines, f"{out}/change_log.md").select("section", "slug", "from_ts", "text")


def web_history_report(
    spark: SparkSession, folder: str, out: str | None = None, generated: datetime | None = None, threshold: float = H.SIGNIFICANT_DISTANCE
) -> DataFrame:
    """The report stage: pair report, significant changes, keyword trends, magnitude tables and
    change log, all written below one run folder; returns the manifest of tables."""
    out = out or run_dir(spark, "web_history_report")
    manifest = report_tables(spark, folder, out, threshold=threshold)
    report = spark.read.parquet(f"{out}/_pairs")
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    lines = change_log_lines(H.significant(report, threshold), H.top_delta_text(F.col("deltas"), lex), generated, threshold)
    write_change_log(lines, f"{out}/change_log.md")
    log = spark.read.text(f"{out}/change_log.md").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("change_log").alias("table"), F.lit(f"{out}/change_log.md").alias("path"), "rows"
    )
    return manifest.unionByName(log)
