"""Report tables over significant changes and snapshot indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.times import capture_wall_utc
from driftlens.functions.text import round4
from driftlens.operators.sequence import with_preceding

ROLLING_ROWS = 3
DAY_BUCKET = 8


def _exact_mean4(x: Column) -> Column:
    """Mean of four-decimal values, summed as integer ten-thousandths so order cannot flip a tie."""
    return round4(F.sum(F.rint(x * 10000.0).cast("long")) / F.count(x) / 10000.0)


def magnitude_timeseries(changes: DataFrame) -> DataFrame:
    """Significant changes dated by the earlier version, with a rolling mean of magnitude.

    The rolling mean covers each change and the two before it in (date, slug, to_ts) order across
    all slugs; shorter frames at the start count.  The look-back is windowed per day, so no single
    task sees the whole series.
    """
    base = changes.select(
        capture_wall_utc(F.col("from_ts")).alias("date"),
        "slug",
        "path",
        "magnitude_score",
        "change_category",
        "similarity_score",
        "char_change_ratio",
        "diff_density",
        "keyword_intensity",
        "structural_score",
        "from_ts",
        "to_ts",
    )
    k = ROLLING_ROWS - 1
    rolled = with_preceding(
        base,
        keys=[],
        order=["from_ts", "slug", "to_ts"],
        bucket=F.substring(F.col("from_ts"), 1, DAY_BUCKET),
        values=["magnitude_score"],
        k=k,
        prefix="_p",
    )
    vals = [F.col("magnitude_score")] + [F.col(f"_p{j}")["magnitude_score"] for j in range(1, k + 1)]
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]), vals[0])
    n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals[1:]), F.lit(1))
    return rolled.select(
        "date",
        "slug",
        "path",
        "magnitude_score",
        "change_category",
        "similarity_score",
        "char_change_ratio",
        "diff_density",
        "keyword_intensity",
        "structural_score",
        (total / n).alias("magnitude_rolling_3"),
        "from_ts",
        "to_ts",
    )


def magnitude_monthly(changes: DataFrame) -> DataFrame:
    """Per month of the earlier version and slug: mean, max and count of magnitude, mean distance and
    mean signed length change, to four decimals."""
    month = F.concat(F.substring("from_ts", 1, 4), F.lit("-"), F.substring("from_ts", 5, 2))
    return changes.groupBy(month.alias("year_month"), "slug").agg(
        _exact_mean4(F.col("magnitude_score")).alias("magnitude_score_mean"),
        F.max("magnitude_score").alias("magnitude_score_max"),
        F.count("magnitude_score").alias("magnitude_score_count"),
        _exact_mean4(F.col("cosine_distance")).alias("cosine_distance_mean"),
        round4(F.avg("char_change")).alias("char_change_mean"),
    )


def magnitude_overall(changes: DataFrame) -> DataFrame:
    """One row: number of significant changes, mean and maximum magnitude (null when none)."""
    return changes.agg(
        F.count(F.lit(1)).alias("changes"),
        (F.sum(F.rint(F.col("magnitude_score") * 10000.0).cast("long")) / F.count("magnitude_score") / 10000.0).alias(
            "magnitude_mean"
        ),
        F.max("magnitude_score").alias("magnitude_max"),
    )


def category_share(changes: DataFrame) -> DataFrame:
    """Count and percentage of significant changes per category, largest first.

    The grouped table has at most five rows, so the total over it is a tiny single-task window.
    """
    counts = changes.groupBy("change_category").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "change_category", "count", (F.col("count") * 100.0 / total).alias("percentage")
    ).orderBy(F.desc("count"), "change_category")
