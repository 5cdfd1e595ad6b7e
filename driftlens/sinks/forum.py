"""Publishing one forum pull as three tables: posts, comments and comments with their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.functions.times import DEFAULT_ZONE
from driftlens.operators import forum as FO
from driftlens.sinks.tables import materialize

POST_COLUMNS = [
    "post_id", "id", "created_utc", "created_dt_utc", "created_dt_ch", "subreddit", "title",
    "selftext", "url", "score", "num_comments", "engagement_score", "permalink",
]
COMMENT_COLUMNS = [
    "id", "post_id", "created_utc", "created_dt_utc", "created_dt_ch", "subreddit", "link_title",
    "body", "score", "parent_id", "permalink",
]
JOINED_EXTRA = ["post_title", "post_permalink", "post_subreddit", "post_engagement_score"]


def forum_tables(records: DataFrame, zone: str = DEFAULT_ZONE) -> dict[str, DataFrame]:
    """The three published tables of a record table, each with its full schema even when empty."""
    recs = FO.add_times(FO.conform(records).withColumn("created_utc", F.col("created_utc").try_cast("double")), zone)
    posts, comments = FO.split(recs)
    posts, comments = FO.add_post_ids(FO.add_engagement(posts), comments)
    joined = FO.join_posts(comments, posts)
    raw = [c for c in FO.RECORD_COLUMNS] + [c for c in recs.columns if c not in FO.RECORD_COLUMNS and c not in ("created_dt_utc", "created_dt_ch")]
    joined_cols = raw + ["created_dt_utc", "created_dt_ch", "post_id"] + JOINED_EXTRA
    return {
        "posts": posts.select(*POST_COLUMNS),
        "comments": comments.select(*COMMENT_COLUMNS),
        "comments_posts": joined.select(*joined_cols),
    }


def publish_forum(records: DataFrame, out: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write the three tables as Parquet below ``out``, oldest first (missing times last).

    The pull itself is stored first (``records``), so that it runs once for all three.
    Returns one row per table with its name, row count and location, read from the written files.
    """
    spark = records.sparkSession
    sizes = None
    records = materialize(records, f"{out}/records")
    for name, df in forum_tables(records, zone).items():
        path = f"{out}/{name}"
        df.orderBy(F.col("created_utc").asc_nulls_last(), F.col("id")).write.parquet(path)
        size = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")
        )
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes
