"""Capture listing scan: the captures of tracked pages in a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.functions.times import is_ts14

DEFAULT_START = "20210101"
DEFAULT_END = "20251231"


def pad_bounds(start: str, end: str) -> tuple[str, str]:
    """``yyyyMMdd`` bounds widened to inclusive 14-digit times."""
    return (start + "000000")[:14], (end + "235959")[:14]


def ok_status(statuscode) -> F.Column:
    """Status ``200``, or unknown (null): the archive did not say the capture failed."""
    return F.coalesce(statuscode, F.lit("200")) == "200"


def tracked_captures(captures: DataFrame, tracked: DataFrame) -> DataFrame:
    """Captures whose url equals a tracked url exactly, with the tracked path.

    The tracked table is a dimension; Spark broadcasts it when its measured size allows and falls
    back to a shuffle join otherwise, with adaptive skew splitting for a hot page.
    """
    return captures.join(tracked.select("url", "path"), "url", "inner")


def capture_scan(
    captures: DataFrame, tracked: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Captures of tracked pages with a 14-digit time inside ``[start, end]`` and a usable status.

    Repeated capture rows stay repeated.  The time bounds compare the raw string, so the filter is
    pushed into the Parquet scan.
    """
    lo, hi = pad_bounds(start, end)
    rows = captures.where(
        (F.col("timestamp") >= lo) & (F.col("timestamp") <= hi) & ok_status(F.col("statuscode"))
    ).where(is_ts14(F.col("timestamp")))
    return tracked_captures(rows, tracked)
