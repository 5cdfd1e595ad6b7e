"""Who a discussion turns around: authors ranked by who answers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.forum import COMMENT_PREFIX, POST_PREFIX
from driftlens.session import run_dir
from driftlens.sinks.tables import materialize

DAMPING = 0.85
# Ranks are settled once no author's rank moves by more than this share; they are then within 0.1 %.
SETTLED = 5e-5


def _named(author: str) -> Column:
    return F.col(author).isNotNull() & (F.col(author) != "[deleted]")


def reply_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct comments by which one author answers another: (by, to, replies).

    A comment answers the post or comment that its ``parent_id`` names.  Answers to oneself, to unknown
    records and from or to deleted authors are left out.
    """
    written = posts.select(F.concat(F.lit(POST_PREFIX), "id").alias("parent_id"), F.col("author").alias("to")).unionByName(
        comments.select(F.concat(F.lit(COMMENT_PREFIX), "id").alias("parent_id"), F.col("author").alias("to"))
    ).where(_named("to")).distinct()
    answers = comments.where(_named("author")).select("id", F.col("author").alias("by"), "parent_id").join(written, "parent_id")
    return answers.where("by <> to").select("id", "by", "to").distinct().groupBy("by", "to").agg(F.count("*").alias("replies"))


def author_influence(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every named author with the replies they got, from how many authors, and their rank.

    An author hands 85 % of their rank to those they answer, by the number of replies; the rest, and
    the rank of authors who answer nobody, is dealt to all alike.  Ranks add up to 1.

    Authors whom nobody answers all have that common share as their rank, so a round moves one row per
    pair of authors and one per answered author, and sums are combined before the shuffle.  Each
    round is stored; the program sees two numbers of it.
    """
    spark = posts.sparkSession
    out = run_dir(spark, "author_influence")
    authors = materialize(posts.select("author").unionByName(comments.select("author")).where(_named("author")).distinct(), f"{out}/authors")
    count = authors.count()
    counts = materialize(reply_counts(posts, comments), f"{out}/replies")
    made = counts.groupBy("by").agg(F.sum("replies").alias("made"))
    shares = materialize(counts.join(made, "by").select("by", "to", (DAMPING * F.col("replies") / F.col("made")).alias("share")), f"{out}/shares")

    # ``given`` is what an answered author gets from others, beside the common share of all.
    common, given = 1 / max(count, 1), counts.select(F.col("to").alias("author"), F.lit(0.0).alias("given")).distinct()
    step, moved = 0, 1.0
    while count and moved > SETTLED:
        rank = F.coalesce("given", F.lit(0.0)) + common
        handed = shares.join(given.withColumnRenamed("author", "by"), "by", "left").groupBy(F.col("to").alias("author")).agg(F.sum(rank * F.col("share")).alias("given"))
        now = materialize(handed, f"{out}/round-{step}")
        total = now.agg(F.sum("given")).first()[0] or 0.0
        before, common = common, (1 - total) / count
        change = F.abs((F.col("given") + common) / (F.col("old") + before) - 1)
        moved = max(abs(common / before - 1), now.join(given.withColumnRenamed("given", "old"), "author").agg(F.max(change)).first()[0] or 0.0)
        given, step = now, step + 1

    got = counts.groupBy(F.col("to").alias("author")).agg(F.sum("replies").alias("replies"), F.count("*").alias("repliers"))
    zero = F.lit(0).cast("long")
    return authors.join(got.join(given, "author"), "author", "left").select(
        "author", F.coalesce("replies", zero).alias("replies"), F.coalesce("repliers", zero).alias("repliers"),
        (F.coalesce("given", F.lit(0.0)) + common).alias("rank"),
    )
