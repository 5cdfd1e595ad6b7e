"""Pages captured at uneven times, brought to one row a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.text import strip_source_lines, text_hash
from driftlens.functions.times import capture_instant
from driftlens.operators.passages import page_address

FIRST_MONTH, LAST_MONTH = "2021-01", "2025-12"


def _month_number(text: Column, month_at: int) -> Column:
    """Months since year 0 of a text that starts with the year and has the month at ``month_at``."""
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, month_at, 2).cast("int") - 1


def monthly_panel(snapshots: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """The text in force on every page at the end of each month from ``first`` to ``last`` (``yyyy-MM``).

    A page has rows from the month of its first version on; a month without a capture repeats the
    version before.  ``age_days`` counts from the capture to the month's end.  ``changed`` tells whether
    the text without source lines differs from that of the month before, null for a page's first month.

    Only the last version of a page and month is kept, as a grouped maximum, before anything is
    ordered; what is ordered per page is then one row a month, however often it was captured.
    """
    ts = F.col("timestamp")
    usable = snapshots.where(F.col("text").isNotNull() & capture_instant(ts).isNotNull())
    latest = usable.groupBy(page_address(F.col("archive_url"), ts).alias("page"), _month_number(ts, 5).alias("_month")).agg(
        F.max(F.struct("timestamp", "collected_at", "text")).alias("v")
    )
    by_month = Window.partitionBy("page").orderBy("_month")
    held = latest.select("page", "_month", "v.timestamp", "v.text", text_hash(strip_source_lines(F.col("v.text"))).alias("_clean")).select(
        "*", F.lag("_clean").over(by_month).alias("_before"), F.lead("_month").over(by_month).alias("_next")
    )
    start, end = _month_number(F.lit(first), 6), _month_number(F.lit(last), 6)
    begins, ends = F.greatest("_month", start), F.least(F.col("_next") - 1, end)
    months = held.where(begins <= ends).select("*", F.explode(F.sequence(begins, ends)).alias("_at"))
    day = F.last_day(F.make_date(F.floor(F.col("_at") / 12).cast("int"), F.col("_at") % 12 + 1, F.lit(1)))
    captured = F.make_date(*[F.substring("timestamp", at, n).cast("int") for at, n in ((1, 4), (5, 2), (7, 2))])
    return months.select(
        "page", F.date_format(day, "yyyy-MM").alias("month"), "timestamp", F.date_diff(day, captured).alias("age_days"),
        F.when(F.col("_at") > F.col("_month"), False).otherwise(F.col("_clean") != F.col("_before")).alias("changed"), "text",
    )
