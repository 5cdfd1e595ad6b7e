"""Forum dump jobs: records, times, engagement, submission ids, joins and reply trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from driftlens.functions.forum import COMMENT_PREFIX, POST_PREFIX, after_prefix, engagement, post_id_of_comment
from driftlens.functions.times import DEFAULT_ZONE, checked_zone, epoch_wall_utc, nan_to_null, wall_time_in_zone
from driftlens.operators.sequence import global_position

DEFAULT_SITE = "https://www.reddit.com"
DEFAULT_POST_LIMIT = 1000
DEFAULT_COMMENT_LIMIT = 5000

# The 14 columns every forum record has, in order.
RECORD_COLUMNS = [
    "type", "id", "created_utc", "subreddit", "title", "selftext", "url", "score",
    "num_comments", "permalink", "link_id", "body", "parent_id", "link_title",
]

POST_FIELDS = ["id", "created_utc", "subreddit", "title", "selftext", "url", "score", "num_comments", "permalink"]
COMMENT_FIELDS = ["id", "created_utc", "subreddit", "link_id", "body", "score", "parent_id", "permalink"]


def newest_first(created_utc: Column) -> list[Column]:
    """Order newest first, NaN and missing times last, then id ascending."""
    return [nan_to_null(created_utc).desc_nulls_last(), F.col("id").asc()]


def post_records(posts: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Posts as forum records: type ``post``, NaN times as null, permalink with the site prefix."""
    return posts.select(
        F.lit("post").alias("type"),
        "id",
        nan_to_null(F.col("created_utc")).alias("created_utc"),
        "subreddit",
        "title",
        "selftext",
        "url",
        "score",
        "num_comments",
        F.concat(F.lit(site), F.col("permalink")).alias("permalink"),
    )


def best_titles(posts: DataFrame) -> DataFrame:
    """One title per post id: the row with the greatest score, a missing score lowest; among rows
    with equal scores the greatest title, so the choice never depends on row order."""
    return posts.groupBy("id").agg(
        F.max_by(F.col("title"), F.struct(F.col("score").isNotNull(), F.col("score"), F.col("title"))).alias("link_title")
    )


def with_link_title(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Give each comment the title of its submission, looked up in the whole post dump."""
    key = after_prefix(F.col("link_id"), POST_PREFIX)
    titles = best_titles(posts.select("id", "title", "score")).withColumnRenamed("id", "_post")
    return comments.withColumn("_post", key).join(titles, "_post", "left").drop("_post")


def comment_records(comments: DataFrame, posts: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Comments as forum records with their submission titles."""
    recs = comments.select(
        F.lit("comment").alias("type"),
        "id",
        nan_to_null(F.col("created_utc")).alias("created_utc"),
        "subreddit",
        "link_id",
        "body",
        "score",
        "parent_id",
        F.concat(F.lit(site), F.col("permalink")).alias("permalink"),
    )
    return with_link_title(recs, posts)


def newest(df: DataFrame, n: int) -> DataFrame:
    """The n newest rows (a distributed top-k)."""
    return df.orderBy(*newest_first(F.col("created_utc"))).limit(n)


def user_posts(posts: DataFrame, author: str, n: int = DEFAULT_POST_LIMIT, site: str = DEFAULT_SITE) -> DataFrame:
    return post_records(newest(posts.where(F.col("author") == author), n), site)


def community_posts(posts: DataFrame, community: str, n: int = DEFAULT_POST_LIMIT, site: str = DEFAULT_SITE) -> DataFrame:
    return post_records(newest(posts.where(F.col("subreddit") == community), n), site)


def _newest_comment_records(comments: DataFrame, posts: DataFrame, n: int, site: str) -> DataFrame:
    """The n newest of ``comments`` as records; titles are sought only among their submissions.

    The choice is stored, as comments of one second could change places if it ran twice.
    """
    chosen = newest(comments, n).checkpoint()
    wanted = chosen.select(after_prefix(F.col("link_id"), POST_PREFIX).alias("id")).distinct()
    return comment_records(chosen, posts.join(wanted, "id", "left_semi"), site).select(*COMMENT_RECORD)


def user_comments(
    comments: DataFrame, posts: DataFrame, author: str, n: int = DEFAULT_COMMENT_LIMIT, site: str = DEFAULT_SITE
) -> DataFrame:
    return _newest_comment_records(comments.where(F.col("author") == author), posts, n, site)


def community_comments(
    comments: DataFrame, posts: DataFrame, community: str, n: int = DEFAULT_COMMENT_LIMIT, site: str = DEFAULT_SITE
) -> DataFrame:
    return _newest_comment_records(comments.where(F.col("subreddit") == community), posts, n, site)


COMMENT_RECORD = ["type", "id", "created_utc", "subreddit", "link_id", "body", "score", "parent_id", "permalink", "link_title"]


def union_records(posts: DataFrame, comments: DataFrame | None) -> DataFrame:
    """Posts and, when given, comments as one table; columns of one side are null for the other."""
    p = posts.withColumn("type", F.lit("post"))
    if comments is None:
        return p
    return p.unionByName(comments.withColumn("type", F.lit("comment")), allowMissingColumns=True)


def conform(records: DataFrame) -> DataFrame:
    """Give records all 14 forum columns in order (missing ones as null strings), extras after."""
    present = set(records.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast(StringType()).alias(c) for c in RECORD_COLUMNS]
    extra = [F.col(c) for c in records.columns if c not in RECORD_COLUMNS]
    return records.select(*cols, *extra)


def split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts and comments of a record table; any other type, including null, is dropped."""
    return records.where(F.col("type") == "post"), records.where(F.col("type") == "comment")


def add_times(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Coerce ``created_utc`` to a number and add naive UTC and naive local times."""
    zone = checked_zone(zone)
    utc = epoch_wall_utc(F.col("created_utc"))
    return records.withColumn("created_dt_utc", utc).withColumn("created_dt_ch", wall_time_in_zone(utc, zone))


def add_engagement(posts: DataFrame) -> DataFrame:
    return posts.withColumn("engagement_score", engagement(F.col("score"), F.col("num_comments")))


def add_post_ids(posts: DataFrame, comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        posts.withColumn("post_id", F.col("id").cast("string")),
        comments.withColumn("post_id", post_id_of_comment(F.col("parent_id"), F.col("link_id"))),
    )


def join_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments with their post's title, permalink, community and engagement (left join).

    Orphans keep null ``post_*`` columns; a post id listed twice gives two rows.  A post with very
    many comments is split by adaptive skew handling instead of landing in one task.
    """
    side = posts.select(
        F.col("post_id"),
        F.col("title").alias("post_title"),
        F.col("permalink").alias("post_permalink"),
        F.col("subreddit").alias("post_subreddit"),
        F.col("engagement_score").cast(DoubleType()).alias("post_engagement_score"),
    ).where(F.col("post_id").isNotNull())
    return comments.join(side, "post_id", "left")


def chronological(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """All posts and comments with their 1-based position by time (missing last), id, type."""
    rows = posts.select(F.lit("post").alias("type"), "id", nan_to_null(F.col("created_utc")).alias("created_utc")).unionByName(
        comments.select(F.lit("comment").alias("type"), "id", nan_to_null(F.col("created_utc")).alias("created_utc"))
    )
    order = [F.col("created_utc").asc_nulls_last(), F.col("id").asc_nulls_last(), F.col("type").asc()]
    return global_position(rows, order).select("seq", "type", "id", "created_utc")


def activity_monthly(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community and UTC month: posts, comments and distinct named authors."""

    def rows(df: DataFrame, kind: str) -> DataFrame:
        t = nan_to_null(F.col("created_utc"))
        return df.where(F.col("subreddit").isNotNull() & t.isNotNull()).select(
            "subreddit",
            F.date_format(epoch_wall_utc(F.col("created_utc")), "yyyy-MM").alias("month"),
            F.lit(kind).alias("kind"),
            F.when(F.col("author") != "[deleted]", F.col("author")).alias("author"),
        )

    both = rows(posts, "post").unionByName(rows(comments, "comment"))
    return both.groupBy("subreddit", "month").agg(
        F.count_if(F.col("kind") == "post").alias("posts"),
        F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_distinct("author").alias("authors"),
    )


def reply_depth(comments: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Depth of each comment in its reply tree and the submission at its root.

    Pointer jumping: every unresolved comment points at an ancestor ``dist`` levels up; each round
    joins it with that ancestor and either resolves it (the ancestor knows its depth) or jumps to the
    ancestor's pointer, doubling the distance covered.  Chains of length L resolve in about log2(L)
    rounds, each one distributed join.  Rounds stop when nothing moves; what is left sits on a cycle
    or hangs below one and gets null.  Each round is checkpointed to keep the lineage short.
    """
    base = comments.groupBy("id").agg(F.min("parent_id").alias("parent"))
    parent_comment = after_prefix(F.col("parent"), COMMENT_PREFIX)
    known = base.select(F.col("id").alias("_target"))
    state = (
        base.withColumn("_target", parent_comment)
        .join(known.withColumn("_known", F.lit(True)), "_target", "left")
        .select(
            "id",
            F.when(F.col("parent").startswith(POST_PREFIX), F.lit(1).cast(LongType())).alias("depth"),
            after_prefix(F.col("parent"), POST_PREFIX).alias("root"),
            F.when(F.coalesce(F.col("_known"), F.lit(False)), F.col("_target")).alias("ptr"),
            F.when(F.coalesce(F.col("_known"), F.lit(False)), F.lit(1).cast(LongType())).alias("dist"),
        )
        .checkpoint()
    )
    pending = state.where(F.col("ptr").isNotNull()).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        anc = state.select(
            F.col("id").alias("ptr"),
            F.col("depth").alias("a_depth"),
            F.col("root").alias("a_root"),
            F.col("ptr").alias("a_ptr"),
            F.col("dist").alias("a_dist"),
        )
        stepped = state.join(anc, "ptr", "left")
        moving = F.col("ptr").isNotNull()
        resolved = moving & F.col("a_depth").isNotNull()
        state = stepped.select(
            "id",
            F.when(resolved, F.col("dist") + F.col("a_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(resolved, F.col("a_root")).otherwise(F.col("root")).alias("root"),
            F.when(moving & ~resolved, F.col("a_ptr")).alias("ptr"),
            F.when(moving & ~resolved & F.col("a_ptr").isNotNull(), F.col("dist") + F.col("a_dist")).alias("dist"),
        ).checkpoint()
        left = state.where(F.col("ptr").isNotNull()).count()
        if left == pending:
            break
        pending = left
    return state.select("id", "depth", "root").withColumnRenamed("root", "root_post_id")
