"""Collection runs: which captures each run wanted by its own settings, and what it fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.times import capture_instant, period_key
from driftlens.operators.fetch import good_body
from driftlens.sources.captures import DEFAULT_END, DEFAULT_START, ok_status

DEFAULT_SAMPLING = "monthly"
CAPTURE = ["url", "timestamp", "archive_url"]


def wanted_captures(runs: DataFrame, captures: DataFrame, tracked: DataFrame) -> DataFrame:
    """Captures of tracked pages that every run wanted: those in its date range, or the first of each
    period that it sampled.

    A range is joined by the capture years it covers, so that Spark can hash both sides; the bounds
    then decide.  The first capture of a period is a grouped minimum, combined before the shuffle.
    """
    start, end = F.coalesce("start_date", F.lit(DEFAULT_START)), F.coalesce("end_date", F.lit(DEFAULT_END))
    years = F.sequence(F.substring(start, 1, 4).cast("int"), F.substring(end, 1, 4).cast("int"))
    ranges = runs.where(start <= end).select(
        "run_id", F.concat(start, F.lit("000000")).alias("_from"), F.concat(end, F.lit("235959")).alias("_to"),
        F.coalesce("sampling", F.lit(DEFAULT_SAMPLING)).alias("_sampling"), F.explode(years).alias("_year"),
    )
    usable = captures.where(ok_status(F.col("statuscode")) & capture_instant(F.col("timestamp")).isNotNull())
    usable = usable.join(tracked.select("url"), "url", "left_semi").select(*CAPTURE, F.substring("timestamp", 1, 4).cast("int").alias("_year"))
    found = usable.join(ranges, "_year").where((F.col("timestamp") >= F.col("_from")) & (F.col("timestamp") <= F.col("_to")))

    def sampled(mode: str) -> Column:
        return F.when(F.col("_sampling") == mode, period_key(F.col("timestamp"), mode))

    # Without sampling every capture is a period of its own.
    period = F.coalesce(*[sampled(m) for m in ("yearly", "quarterly", "monthly")], F.concat("timestamp", F.lit(" "), "archive_url"))
    first = found.groupBy("run_id", "url", period.alias("_period")).agg(F.min(F.struct("timestamp", "archive_url")).alias("_first"))
    return first.select("run_id", "url", "_first.*")


def run_bodies(runs: DataFrame, wanted: DataFrame, fetches: DataFrame) -> DataFrame:
    """``wanted`` captures with the outcome of their run's own fetches and the latest good body.

    A fetch belongs to the run during which it was made.  Only fetches of wanted captures are moved.
    """
    asked = wanted.join(runs.select("run_id", "started_at", "finished_at"), "run_id").select("run_id", "archive_url", "started_at", "finished_at").distinct()
    during = F.col("fetched_at").between(F.col("started_at"), F.col("finished_at"))
    good = good_body(F.col("status"), F.col("html"))
    made = fetches.select("archive_url", "fetched_at", F.when(good, F.col("html")).alias("html")).join(asked, "archive_url").where(during)
    told = made.groupBy("run_id", "archive_url").agg(
        F.max_by("html", F.when(F.col("html").isNotNull(), F.col("fetched_at"))).alias("html"), F.lit(True).alias("_fetched")
    )
    outcome = F.when(F.col("html").isNotNull(), "ok").when(F.col("_fetched"), "failed").otherwise("not fetched")
    return wanted.join(told, ["run_id", "archive_url"], "left").select("run_id", *CAPTURE, outcome.alias("outcome"), "html")
