"""Jobs over the forum dump (posts and comments)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.forum import as_number, engagement, is_self_post, link_host, post_id_of_comment
from driftlens.functions.keywords import Lexicon, bucket_counts, with_terms
from driftlens.functions.times import epoch_month, nan_to_null
from driftlens.operators import forum as FO
from driftlens.operators import forum_bulk as FB
from driftlens.operators.influence import author_influence as author_ranks
from driftlens.operators.partitioning import spread
from driftlens.session import run_dir
from driftlens.sinks.forum import COMMENT_COLUMNS, POST_COLUMNS, publish_forum
from driftlens.sinks.tables import materialize
from driftlens.sources import tables as T


def _posts(spark, folder):
    return T.forum_posts(spark, folder)


def _comments(spark, folder):
    return T.forum_comments(spark, folder)


def busiest(df: DataFrame, column: str) -> str | None:
    """The value of ``column`` with the most rows (ties: smallest value), ignoring null and ``[deleted]``.

    Only the single winning value reaches the driver.
    """
    top = (
        df.where(F.col(column).isNotNull() & (F.col(column) != "[deleted]"))
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .limit(1)
        .collect()
    )
    return top[0][0] if top else None


def forum_times(spark: SparkSession, folder: str) -> DataFrame:
    """Naive UTC and naive Zurich times of every post and comment."""
    rows = _posts(spark, folder).select(F.lit("post").alias("type"), "id", "created_utc").unionByName(
        _comments(spark, folder).select(F.lit("comment").alias("type"), "id", "created_utc")
    )
    return FO.add_times(rows)


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Score plus number of comments of every post."""
    p = _posts(spark, folder)
    return p.select("id", "score", "num_comments", engagement(F.col("score"), F.col("num_comments")).alias("engagement_score"))


def derive_post_id(spark: SparkSession, folder: str) -> DataFrame:
    """The submission id of every post and comment."""
    p = _posts(spark, folder).select(F.lit("post").alias("type"), "id", F.col("id").alias("post_id"))
    c = _comments(spark, folder).select(
        F.lit("comment").alias("type"), "id", post_id_of_comment(F.col("parent_id"), F.col("link_id")).alias("post_id")
    )
    return p.unionByName(c)


UNION_COLUMNS = [
    "type", "id", "author", "created_utc", "subreddit", "title", "selftext", "url", "score",
    "num_comments", "permalink", "link_id", "body", "parent_id",
]


def forum_union(spark: SparkSession, folder: str, with_comments: bool = True) -> DataFrame:
    """Posts and, unless switched off, comments as one record table."""
    comments = _comments(spark, folder) if with_comments else None
    u = FO.union_records(_posts(spark, folder), comments)
    return u.select(*[F.col(c) if c in u.columns else F.lit(None).cast("string").alias(c) for c in UNION_COLUMNS])


def forum_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Every post and comment with its position in time order."""
    return FO.chronological(_posts(spark, folder), _comments(spark, folder))


def comments_with_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment with its post's title, permalink, community and engagement."""
    posts, comments = FO.add_post_ids(FO.add_engagement(_posts(spark, folder)), _comments(spark, folder))
    j = FO.join_posts(comments, posts)
    return j.select("id", "post_id", "post_title", "post_permalink", "post_subreddit", "post_engagement_score")


def comment_link_title(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment with its submission's title from the whole post dump."""
    return FO.with_link_title(_comments(spark, folder).select("id", "link_id"), _posts(spark, folder))


def user_posts(spark: SparkSession, folder: str, author: str | None = None, n: int = FO.DEFAULT_POST_LIMIT) -> DataFrame:
    """Newest posts of one author (by default the most active one)."""
    posts = _posts(spark, folder)
    author = author if author is not None else busiest(posts, "author")
    return FO.user_posts(posts, author, n)


def user_comments(spark: SparkSession, folder: str, author: str | None = None, n: int = FO.DEFAULT_COMMENT_LIMIT) -> DataFrame:
    """Newest comments of one author (by default the most active commenter), with submission titles."""
    comments = _comments(spark, folder)
    author = author if author is not None else busiest(comments, "author")
    return FO.user_comments(comments, _posts(spark, folder), author, n)


def community_posts(spark: SparkSession, folder: str, community: str | None = None, n: int = FO.DEFAULT_POST_LIMIT) -> DataFrame:
    """Newest posts of one community (by default the busiest one)."""
    posts = _posts(spark, folder)
    community = community if community is not None else busiest(posts, "subreddit")
    return FO.community_posts(posts, community, n)


def community_comments(
    spark: SparkSession, folder: str, community: str | None = None, n: int = FO.DEFAULT_COMMENT_LIMIT
) -> DataFrame:
    """Newest comments across one community (by default the busiest one), with submission titles."""
    comments = _comments(spark, folder)
    community = community if community is not None else busiest(comments, "subreddit")
    return FO.community_comments(comments, _posts(spark, folder), community, n)


def community_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, comments and distinct named authors per community and UTC month."""
    return FO.activity_monthly(_posts(spark, folder), _comments(spark, folder))


def comment_reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth and root submission of every distinct comment id."""
    return FO.reply_depth(_comments(spark, folder).select("id", "parent_id"))


def _pull(posts: DataFrame, comments: DataFrame) -> DataFrame:
    return FO.union_records(posts, comments)


def forum_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish posts, comments and comments-with-posts of the whole dump; returns the table sizes."""
    posts = FO.post_records(_posts(spark, folder))
    comments = FO.comment_records(_comments(spark, folder), _posts(spark, folder))
    return publish_forum(_pull(posts, comments), out or run_dir(spark, "forum_export"))


def forum_user_export(
    spark: SparkSession,
    folder: str,
    author: str | None = None,
    out: str | None = None,
    post_limit: int = FO.DEFAULT_POST_LIMIT,
    comment_limit: int = FO.DEFAULT_COMMENT_LIMIT,
    with_comments: bool = True,
) -> DataFrame:
    """Publish the three tables for one author's newest posts and comments."""
    if author is None:
        both = _posts(spark, folder).select("author").unionByName(_comments(spark, folder).select("author"))
        author = busiest(both, "author")
    posts = user_posts(spark, folder, author, post_limit)
    comments = user_comments(spark, folder, author, comment_limit if with_comments else 0)
    return publish_forum(_pull(posts, comments), out or run_dir(spark, "forum_user_export"))


def forum_community_export(
    spark: SparkSession,
    folder: str,
    community: str | None = None,
    out: str | None = None,
    post_limit: int = FO.DEFAULT_POST_LIMIT,
    comment_limit: int = FO.DEFAULT_COMMENT_LIMIT,
    with_comments: bool = True,
) -> DataFrame:
    """Publish the three tables for one community's newest posts and comments."""
    if community is None:
        community = busiest(_posts(spark, folder).select("subreddit"), "subreddit")
    posts = community_posts(spark, folder, community, post_limit)
    comments = community_comments(spark, folder, community, comment_limit if with_comments else 0)
    return publish_forum(_pull(posts, comments), out or run_dir(spark, "forum_community_export"))


def thread_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission with comments: comment rows, distinct named commenters, deepest reply level
    and hours from the post to its last comment (null when either time is missing).

    Comments are grouped by their derived submission id (map-side combined); reply depth comes
    from the distributed reply-tree walk.
    """
    comments = _comments(spark, folder)
    c = comments.select(
        post_id_of_comment(F.col("parent_id"), F.col("link_id")).alias("post_id"),
        F.when(F.col("author") != "[deleted]", F.col("author")).alias("author"),
        nan_to_null(F.col("created_utc")).alias("t"),
    ).where(F.col("post_id").isNotNull())
    per_post = c.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.max("t").alias("last_comment"),
    )
    depth = FO.reply_depth(comments.select("id", "parent_id")).groupBy(F.col("root_post_id").alias("post_id")).agg(
        F.max("depth").alias("max_depth")
    )
    posts = _posts(spark, folder).groupBy(F.col("id").alias("post_id")).agg(
        F.min(nan_to_null(F.col("created_utc"))).alias("posted")
    )
    return (
        per_post.join(depth, "post_id", "left")
        .join(posts, "post_id", "left")
        .select(
            "post_id", "comments", "authors", "max_depth",
            ((F.col("last_comment") - F.col("posted")) / 3600.0).alias("hours_to_last_comment"),
        )
    )


def _named(author):
    return author.isNotNull() & (author != "[deleted]")


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per named author (not null, not ``[deleted]``): posts, comments, distinct communities,
    summed post engagement, summed comment score (bad or missing values count as 0) and the
    epoch seconds of the first and last post or comment (NaN counts as missing).

    One grouped aggregation over the union of both dumps; partial sums combine map-side, so an
    author with a third of all rows still costs no single large task.
    """
    t = nan_to_null(F.col("created_utc").cast("double")).alias("t")
    posts = _posts(spark, folder).select(
        "author", "subreddit", t,
        F.lit(1).alias("is_post"),
        engagement(F.col("score"), F.col("num_comments")).alias("post_engagement"),
        F.lit(0.0).alias("comment_score"),
    )
    comments = _comments(spark, folder).select(
        "author", "subreddit", t,
        F.lit(0).alias("is_post"),
        F.lit(0.0).alias("post_engagement"),
        F.coalesce(as_number(F.col("score")), F.lit(0.0)).alias("comment_score"),
    )
    rows = posts.unionByName(comments).where(_named(F.col("author")))
    return rows.groupBy("author").agg(
        F.sum("is_post").alias("posts"),
        F.sum(1 - F.col("is_post")).alias("comments"),
        F.count_distinct("subreddit").alias("communities"),
        F.sum("post_engagement").alias("post_engagement"),
        F.sum("comment_score").alias("comment_score"),
        F.min("t").alias("first_activity"),
        F.max("t").alias("last_activity"),
    )


def linked_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Per community and linked site: link posts, distinct named authors and summed engagement.

    A link post is a post whose URL has a host and does not point to its own discussion page;
    the site is the lower-cased host without ``www.``.  Posts without a community are skipped.
    """
    p = _posts(spark, folder)
    links = p.where(F.col("subreddit").isNotNull() & ~is_self_post(F.col("url"), F.col("permalink"))).select(
        "subreddit",
        link_host(F.col("url")).alias("host"),
        F.when(_named(F.col("author")), F.col("author")).alias("author"),
        engagement(F.col("score"), F.col("num_comments")).alias("e"),
    ).where(F.col("host").isNotNull())
    return links.groupBy("subreddit", "host").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("authors"),
        F.sum("e").alias("engagement"),
    )


def community_topic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per community, UTC month and lexicon bucket: comments in that community and month, those
    mentioning the bucket (a word-bounded, case-insensitive term match in the body), the mentions
    summed and the share of comments mentioning it.  A comment without a body mentions nothing
    but still counts; comments without a community or a time are skipped.

    Terms are counted per comment; one grouped aggregation then combines map-side, so a busy
    community costs no single large task.
    """
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    zeros = F.array_repeat(F.lit(0).cast("long"), lex.size)
    c = spread(_comments(spark, folder)).select(
        "subreddit", epoch_month(F.col("created_utc")).alias("month"), "body"
    ).where(F.col("subreddit").isNotNull() & F.col("month").isNotNull())
    # The counts are exploded where they are computed: exploding a column that holds them would
    # let the optimizer copy the whole counting expression into an inferred non-empty filter.
    counts = F.coalesce(bucket_counts(F.col("body"), lex), zeros)
    per_bucket = with_terms(c, "body", lex).select("subreddit", "month", F.posexplode(counts).alias("idx", "n")).groupBy(
        "subreddit", "month", "idx"
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("n") > 0).alias("mentioning"),
        F.sum("n").alias("mentions"),
    )
    positions = F.array(*[F.lit(p) for p, _ in lex.buckets]) if lex.buckets else F.array().cast("array<int>")
    names = F.array(*[F.lit(n) for _, n in lex.buckets]) if lex.buckets else F.array().cast("array<string>")
    return per_bucket.select(
        "subreddit",
        "month",
        F.element_at(positions, F.col("idx") + 1).alias("bucket_pos"),
        F.element_at(names, F.col("idx") + 1).alias("bucket"),
        "comments",
        "mentioning",
        "mentions",
        (F.col("mentioning") / F.col("comments")).alias("share"),
    )


def first_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: posts, posts that drew at least one comment, and the mean and greatest hours
    from a post to its first comment (over posts where both times are known).

    A post id listed more than once counts once, with its earliest time and smallest community
    name.  A comment belongs to the submission derived from its parent and link references.  The
    first comment per submission is a grouped minimum, combined map-side, so a post with a third
    of all comments costs no single large task.
    """
    posts = _posts(spark, folder).groupBy("id").agg(
        F.min("subreddit").alias("subreddit"),
        F.min(nan_to_null(F.col("created_utc").cast("double"))).alias("posted"),
    ).where(F.col("subreddit").isNotNull())
    first = (
        _comments(spark, folder)
        .select(
            post_id_of_comment(F.col("parent_id"), F.col("link_id")).alias("id"),
            nan_to_null(F.col("created_utc").cast("double")).alias("t"),
        )
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first_comment"))
    )
    hours = (F.col("first_comment") - F.col("posted")) / 3600.0
    return posts.join(first, "id", "left").groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("n").isNotNull()).alias("answered"),
        F.avg(hours).alias("mean_hours_to_first_comment"),
        F.max(hours).alias("max_hours_to_first_comment"),
    )


def forum_bulk_export(
    spark: SparkSession,
    folder: str,
    post_limit: int = FO.DEFAULT_POST_LIMIT,
    comment_limit: int = FO.DEFAULT_COMMENT_LIMIT,
    with_comments: bool = True,
    out: str | None = None,
) -> DataFrame:
    """Pull the newest posts and comments of every community and every author, and publish them.

    Writes three tables below ``out``: posts with times and engagement, comments with times and
    submission titles, and comments joined to those posts that their target took.  Returns one row per
    target and record taken.
    """
    out = out or run_dir(spark, "forum_bulk_export")
    posts, comments = _posts(spark, folder), _comments(spark, folder)
    records = FO.union_records(*FO.add_post_ids(posts, comments if with_comments else comments.where(F.lit(False))))
    materialize(FB.newest_of_all(records, {"post": post_limit, "comment": comment_limit}), f"{out}/taken", ["type"])
    taken = FB.with_taken_posts(spark.read.parquet(f"{out}/taken"))

    target = ["kind", "name", "pos"]
    side = {kind: FO.add_times(taken.where(F.col("type") == kind)) for kind in ("post", "comment")}
    made = materialize(FO.add_engagement(side["post"]).select(*target, "author", *POST_COLUMNS), f"{out}/posts")
    wanted = side["comment"].select(FO.after_prefix(F.col("link_id"), FO.POST_PREFIX).alias("id")).distinct()
    titled = FO.with_link_title(side["comment"], posts.join(wanted, "id", "left_semi"))
    said = materialize(titled.select(*target, "author", "link_id", "post_taken", *COMMENT_COLUMNS), f"{out}/comments")
    post = F.struct("title", "permalink", "subreddit", "engagement_score").alias("post")
    said.where("post_taken").join(made.select("kind", "name", "post_id", post), ["kind", "name", "post_id"]).write.parquet(f"{out}/comments_posts")
    return taken.select("kind", "name", "type", "pos", "id", "post_id", "post_taken")


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Forum authors by who answers them, an answer from a much-answered author weighing more."""
    return author_ranks(_posts(spark, folder), _comments(spark, folder))
