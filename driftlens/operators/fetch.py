"""Download outcomes of archived pages and the bodies attached to captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.times import capture_instant, report_month


def good_body(status: Column, html: Column) -> Column:
    """A fetch that gave a usable page: status 200 and a non-empty body."""
    return F.coalesce((status == 200) & (F.length(html) > 0), F.lit(False))


def outcome_of(status: Column, html: Column) -> Column:
    """``ok``, ``empty`` (200 without body), ``no answer`` (no status) or ``http <status>``."""
    return (
        F.when(good_body(status, html), F.lit("ok"))
        .when(status == 200, F.lit("empty"))
        .when(status.isNull(), F.lit("no answer"))
        .otherwise(F.concat(F.lit("http "), status.cast("string")))
    )


def fetch_summary(fetches: DataFrame) -> DataFrame:
    """Per archive URL: attempts, status and outcome of the latest attempt, the latest good body and
    first/last fetch times.

    A grouped aggregation with map-side combining; a URL tried many times costs no single task.
    """
    # Told per attempt, so that bodies are only moved for those who read ``ok_html``.
    told = fetches.select(
        "archive_url", "status", "fetched_at", outcome_of(F.col("status"), F.col("html")).alias("outcome"),
        F.when(good_body(F.col("status"), F.col("html")), F.col("html")).alias("html"),
    )
    ok = F.col("outcome") == "ok"
    return told.groupBy("archive_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "outcome"), F.col("fetched_at")).alias("last"),
        F.count_if(ok).alias("ok_attempts"),
        F.max_by(F.col("html"), F.when(ok, F.col("fetched_at"))).alias("ok_html"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Final download outcome of every archived URL in the fetch log."""
    s = fetch_summary(fetches.select("archive_url", "status", "html", "fetched_at"))
    return s.select(
        "archive_url",
        "attempts",
        F.col("last.status").alias("last_status"),
        F.col("last.outcome").alias("outcome"),
        "ok_attempts",
        "first_fetched",
        "last_fetched",
    )


def capture_bodies(captures: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per distinct archive URL of ``captures`` with its body, or a reason for none.

    ``ok`` is true when some fetch gave status 200 and a non-empty body; the latest such body is
    attached.  Otherwise the latest fetch names the reason, or ``not fetched`` when there was none.
    Fetches of other URLs are left out before any body is grouped.
    """
    distinct = captures.groupBy("archive_url").agg(F.min(F.struct("path", "timestamp")).alias("c"))
    asked = fetches.join(distinct.select("archive_url"), "archive_url", "left_semi")
    s = fetch_summary(asked.select("archive_url", "status", "html", "fetched_at"))
    joined = distinct.join(s, "archive_url", "left")
    ok = F.col("ok_attempts").isNotNull() & (F.col("ok_attempts") > 0)
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("attempts").isNull(), F.lit("not fetched"))
        .otherwise(F.col("last.outcome"))
    )
    return joined.select(
        "archive_url",
        F.col("c.path").alias("path"),
        F.col("c.timestamp").alias("timestamp"),
        ok.alias("ok"),
        F.when(F.col("last").isNotNull() & ~ok & (F.col("last.status") == 200), F.lit("empty body"))
        .when(F.col("last").isNotNull() & ~ok & F.col("last.status").isNull(), F.lit("no answer"))
        .otherwise(reason)
        .alias("reason"),
        F.when(ok, F.col("ok_html")).alias("html"),
    )


def refetch_plan(candidates: DataFrame, fetches: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per page and month without a usable body, the capture to download next.

    ``candidates`` (url, timestamp, archive_url) are the captures that would do.  A month is settled as
    soon as any of them has a good body.  Otherwise ``next_url`` is the earliest one tried fewer than
    ``max_attempts`` times, null if none is left.

    Attempts are counted per archive URL on the scan side, so no body is moved, and the plan is one
    grouped aggregate over captures.
    """
    ts = F.col("timestamp")
    listed = candidates.where(capture_instant(ts).isNotNull()).groupBy("url", report_month(ts).alias("month"), "archive_url").agg(F.min("timestamp").alias("timestamp"))
    tried = fetches.select("archive_url", good_body(F.col("status"), F.col("html")).alias("good")).groupBy("archive_url").agg(
        F.count("*").alias("attempts"), F.max("good").alias("good")
    )
    attempts = F.coalesce("attempts", F.lit(0).cast("long"))
    months = listed.join(tried, "archive_url", "left").groupBy("url", "month").agg(
        F.count("*").alias("captures"), F.sum(attempts).alias("attempts"), F.max(F.coalesce("good", F.lit(False))).alias("_settled"),
        F.min(F.when(attempts < max_attempts, F.struct("timestamp", "archive_url"))).alias("_next"),
    )
    return months.where(~F.col("_settled")).select("url", "month", "captures", "attempts", F.col("_next.archive_url").alias("next_url"))
