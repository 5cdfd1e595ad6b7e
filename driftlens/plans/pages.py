"""Jobs over tracked pages, capture listings and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.text import path_slug as slug_of
from driftlens.functions.times import (
    DEFAULT_ZONE,
    capture_instant,
    capture_local,
    period_key,
    quarter_key,
    report_month,
)
from driftlens.operators import fetch as FE
from driftlens.operators.history import sample_snapshots as sample
from driftlens.session import run_dir
from driftlens.sinks.tables import materialize
from driftlens.sources import captures as CS
from driftlens.sources import tables as T


def path_slug(spark: SparkSession, folder: str) -> DataFrame:
    """File-safe slug of every tracked path."""
    t = T.tracked_pages(spark, folder)
    return t.select("url", "path", slug_of(F.col("path")).alias("slug"))


def capture_scan(
    spark: SparkSession, folder: str, start: str = CS.DEFAULT_START, end: str = CS.DEFAULT_END
) -> DataFrame:
    """Captures of tracked pages inside ``[start, end]`` with status 200 or unknown."""
    rows = CS.capture_scan(T.captures(spark, folder), T.tracked_pages(spark, folder), start, end)
    return rows.select("path", "url", "timestamp", "archive_url")


def sample_snapshots(spark: SparkSession, folder: str, mode: str = "monthly") -> DataFrame:
    """First in-range capture per tracked path and UTC period."""
    return sample(capture_scan(spark, folder), mode)


def capture_times(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """UTC instant and local wall time of every capture row."""
    c = T.captures(spark, folder)
    return c.select(
        "archive_url",
        "timestamp",
        capture_instant(F.col("timestamp")).alias("dt_utc"),
        capture_local(F.col("timestamp"), zone).alias("dt_local"),
    )


def period_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter, month and report-month keys of captures with a valid time."""
    c = T.captures(spark, folder).where(capture_instant(F.col("timestamp")).isNotNull())
    ts = F.col("timestamp")
    return c.select(
        "archive_url",
        "timestamp",
        F.substring(ts, 1, 4).cast("int").alias("year"),
        quarter_key(ts).alias("quarter"),
        period_key(ts, "monthly").alias("month"),
        report_month(ts).alias("report_month"),
    )


def capture_density_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked url and UTC month: captures, captures with a usable status, distinct contents."""
    c = T.captures(spark, folder).select("url", "timestamp", "statuscode", "digest")
    c = c.where(capture_instant(F.col("timestamp")).isNotNull())
    rows = CS.tracked_captures(c, T.tracked_pages(spark, folder))
    return rows.groupBy("url", report_month(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(CS.ok_status(F.col("statuscode"))).alias("ok_captures"),
        F.count_distinct("digest").alias("digests"),
    )


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Final download outcome per archived URL of the fetch log."""
    return FE.fetch_outcomes(T.fetches(spark, folder))


BODY_COLUMNS = ["archive_url", "path", "timestamp", "ok", "reason", "html"]


def capture_bodies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bodies of in-range tracked captures; captures without one go to a reject table.

    The result is written once below ``out`` (a fresh run folder by default): ``bodies`` holds
    every capture, ``rejects`` those without a usable body and their reason.
    """
    out = out or run_dir(spark, "capture_bodies")
    scan = CS.capture_scan(T.captures(spark, folder), T.tracked_pages(spark, folder))
    result = materialize(FE.capture_bodies(scan, T.fetches(spark, folder)), f"{out}/bodies")
    result.where(~F.col("ok")).select("archive_url", "path", "timestamp", "reason").write.parquet(
        f"{out}/rejects"
    )
    return result.select(*BODY_COLUMNS)


def capture_gaps(spark: SparkSession, folder: str, start: str = CS.DEFAULT_START, end: str = CS.DEFAULT_END) -> DataFrame:
    """Per tracked url, the longest stretch between consecutive usable captures in the range.

    Shows how far monthly sampling can be trusted for each page.  Consecutive captures are found
    with the bucketed look-back (per url and month), so the busiest page never sits in one task.
    """
    from driftlens.operators.sequence import with_preceding

    scan = CS.capture_scan(T.captures(spark, folder), T.tracked_pages(spark, folder), start, end)
    times = scan.groupBy("url", "timestamp").agg(F.min("path").alias("path"))
    paired = with_preceding(times, ["url"], ["timestamp"], F.substring("timestamp", 1, 6), ["timestamp"], 1, "_p")
    gap = (
        capture_instant(F.col("timestamp")).cast("long") - capture_instant(F.col("_p1.timestamp")).cast("long")
    ) / 86400.0
    stretches = paired.where(F.col("_p1").isNotNull()).select("url", "path", F.col("_p1.timestamp").alias("gap_from"),
                                                                F.col("timestamp").alias("gap_to"), gap.alias("days"))
    counts = times.groupBy("url").agg(F.count(F.lit(1)).alias("captures"), F.min("path").alias("path"))
    longest = stretches.groupBy("url").agg(
        F.max_by(F.struct("days", "gap_from", "gap_to"), F.struct("days", F.col("gap_from"))).alias("g")
    )
    return counts.join(longest, "url", "left").select(
        "url", "path", "captures", F.round(F.col("g.days"), 3).alias("longest_gap_days"),
        F.col("g.gap_from").alias("gap_from"), F.col("g.gap_to").alias("gap_to"),
    )


def status_class(statuscode) -> F.Column:
    """``2`` to ``5`` for a three-digit HTTP status by its first digit, ``2`` for no status (the
    archive did not say the capture failed), ``other`` for anything else (``1xx``, ``-``, ...)."""
    return (
        F.when(statuscode.isNull(), F.lit("2"))
        .when(statuscode.rlike("^[2-5][0-9][0-9]$"), F.substring(statuscode, 1, 1))
        .otherwise(F.lit("other"))
    )


def capture_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked url and UTC capture year: captures listed, how many answered 2xx (or gave no
    status), 3xx, 4xx, 5xx or something else, and distinct content digests; how usable the archive
    is for a page in a year.  Every listed row counts; captures without a valid time are skipped.

    One grouped aggregation, combined map-side, so a heavily captured page costs no single task.
    """
    c = T.captures(spark, folder).select("url", "timestamp", "statuscode", "digest")
    c = c.where(capture_instant(F.col("timestamp")).isNotNull())
    rows = CS.tracked_captures(c, T.tracked_pages(spark, folder)).withColumn("cls", status_class(F.col("statuscode")))
    return rows.groupBy("url", F.substring("timestamp", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("cls") == "2").alias("ok"),
        F.count_if(F.col("cls") == "3").alias("redirects"),
        F.count_if(F.col("cls") == "4").alias("client_errors"),
        F.count_if(F.col("cls") == "5").alias("server_errors"),
        F.count_if(F.col("cls") == "other").alias("other"),
        F.count_distinct("digest").alias("digests"),
    )


def digest_change_rate(
    spark: SparkSession, folder: str, start: str = CS.DEFAULT_START, end: str = CS.DEFAULT_END
) -> DataFrame:
    """Per tracked url: usable captures in the study range that carry a content digest, distinct
    digests, how often the digest differs from the previous capture's, the first and last capture
    time and the mean days between changes (null without a change).  It tells how often the
    archive saw a page change, without downloading a single body.

    A capture listed more than once keeps its smallest digest.  Consecutive captures are found
    with the bucketed look-back (per url and month), so the busiest page never sits in one task.
    """
    from driftlens.operators.sequence import with_preceding

    scan = CS.capture_scan(T.captures(spark, folder), T.tracked_pages(spark, folder), start, end)
    rows = scan.where(F.col("digest").isNotNull()).groupBy("url", "timestamp").agg(F.min("digest").alias("digest"))
    paired = with_preceding(rows, ["url"], ["timestamp"], F.substring("timestamp", 1, 6), ["digest"], 1, "_p")
    changed = F.col("_p1").isNotNull() & (F.col("_p1.digest") != F.col("digest"))
    span = (capture_instant(F.max("timestamp")).cast("long") - capture_instant(F.min("timestamp")).cast("long")) / 86400.0
    changes = F.count_if(changed)
    return paired.groupBy("url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("digest").alias("digests"),
        changes.alias("changes"),
        F.min("timestamp").alias("first_capture"),
        F.max("timestamp").alias("last_capture"),
        F.when(changes > 0, span / changes).alias("mean_days_between_changes"),
    )


def refetch_plan(
    spark: SparkSession, folder: str, start: str = CS.DEFAULT_START, end: str = CS.DEFAULT_END, max_attempts: int = 3
) -> DataFrame:
    """Per tracked page and month still without a usable body, the capture to download next."""
    scan = CS.capture_scan(T.captures(spark, folder), T.tracked_pages(spark, folder), start, end)
    return FE.refetch_plan(scan, T.fetches(spark, folder), max_attempts)
