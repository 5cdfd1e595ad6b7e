"""The newest posts and comments of every community and every author at once.

No target is worked on in one task: the records of each target are first counted per hour, which
tells from which hour on its newest n lie.  Older records are dropped before anything is sorted, so a
community that holds a third of the dump costs its last task no more rows than its limit and one hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.times import nan_to_null
from driftlens.operators import forum as FO

TARGET = ["kind", "name", "type"]
HOUR = 3600


def _targets() -> Column:
    """The community and the author that a record belongs to."""
    both = F.array(
        F.struct(F.lit("community").alias("kind"), F.col("subreddit").alias("name")),
        F.struct(F.lit("user").alias("kind"), F.when(F.col("author") != "[deleted]", F.col("author")).alias("name")),
    )
    return F.filter(both, lambda t: t["name"].isNotNull())


def newest_of_all(records: DataFrame, limits: dict[str, int]) -> DataFrame:
    """The newest records of every target and type, numbered from 1 (``pos``).

    ``records`` has id, type, created_utc, subreddit, author and post_id; ``limits`` gives the number to take of
    each type.  Newest first, missing times last, then by id and post; repeated rows count separately.
    """
    hour = F.coalesce(F.floor(nan_to_null(F.col("created_utc")) / HOUR), F.lit(-(2**62)))
    limit = F.coalesce(*[F.when(F.col("type") == t, F.lit(n)) for t, n in limits.items()])

    def dealt(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns, hour.alias("_hour"), F.inline(_targets()))

    counts = dealt(records, "type").groupBy(*TARGET, "_hour").agg(F.count("*").alias("_n"))
    newer = Window.partitionBy(*TARGET).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    # The first hour (counted back) before which the limit is reached; only large targets have one.
    full = counts.withColumn("_newer", F.sum("_n").over(newer)).where(F.col("_newer") >= limit)
    cuts = full.groupBy(*TARGET).agg(F.max("_hour").alias("_cut"))
    recent = dealt(records, *records.columns).join(cuts, TARGET, "left").where(F.col("_cut").isNull() | (F.col("_hour") > F.col("_cut")))
    order = Window.partitionBy(*TARGET).orderBy(*FO.newest_first(F.col("created_utc")), F.col("post_id").asc_nulls_last())
    return recent.withColumn("pos", F.row_number().over(order).cast("long")).where(F.col("pos") <= limit).select(*TARGET, "pos", *[c for c in records.columns if c != "type"])


def with_taken_posts(taken: DataFrame) -> DataFrame:
    """``taken`` with ``post_taken``: whether the record's post is among its target's taken posts."""
    posts = taken.where("type = 'post'").select("kind", "name", F.col("id").alias("post_id"), F.lit(True).alias("_taken")).distinct()
    return taken.join(posts, ["kind", "name", "post_id"], "left").withColumn("post_taken", F.coalesce("_taken", F.lit(False))).drop("_taken")
