"""Jobs over stored snapshot texts, one row per stored text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.keywords import Lexicon, bucket_counts, with_terms
from driftlens.functions.text import char_length
from driftlens.functions.text import normalize_whitespace as tidy
from driftlens.functions.text import strip_source_lines as strip_sources
from driftlens.functions.text import text_hash
from driftlens.functions.times import DEFAULT_ZONE, capture_local
from driftlens.operators import attention as A
from driftlens.operators.history import index_rows
from driftlens.operators.panel import FIRST_MONTH, LAST_MONTH, monthly_panel
from driftlens.operators.partitioning import spread
from driftlens.operators import passages as P
from driftlens.session import run_dir
from driftlens.sinks.tables import materialize
from driftlens.sources import tables as T


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """White-space-normalised text of every stored snapshot."""
    s = T.snapshot_texts(spark, folder)
    return s.select("archive_url", "collected_at", tidy(F.col("text")).alias("text"))


def text_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-1 and code-point length of every stored text, source line included."""
    s = T.snapshot_texts(spark, folder)
    return s.select(
        "archive_url",
        "collected_at",
        text_hash(F.col("text")).alias("text_hash"),
        char_length(F.col("text")).alias("chars"),
    )


def strip_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored texts without their ``[SOURCE]`` lines."""
    s = T.snapshot_texts(spark, folder)
    return s.select("archive_url", "collected_at", strip_sources(F.col("text")).alias("clean_text"))


def index_coverage(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Snapshot count, distinct paths and first/last local capture date of the index rows."""
    rows = index_rows(T.snapshot_texts(spark, folder).select("path", "timestamp", "text"))
    local_date = F.date_format(capture_local(F.col("timestamp"), zone), "yyyy-MM-dd")
    return rows.agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("path").alias("paths"),
        F.min(local_date).alias("first_date"),
        F.max(local_date).alias("last_date"),
    )


def snapshots_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """Index snapshots per path, largest first."""
    rows = index_rows(T.snapshot_texts(spark, folder).select("path", "timestamp", "text"))
    return rows.groupBy("path").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "path")


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored text and bucket, keyword matches in the cleaned text."""
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    s = with_terms(spread(T.snapshot_texts(spark, folder).where(F.col("text").isNotNull())), "text", lex)
    counts = bucket_counts(strip_sources(F.col("text")), lex)
    return _explode_buckets(s.select("archive_url", "collected_at", counts.alias("kw")), lex, ["archive_url", "collected_at"])


def _explode_buckets(df: DataFrame, lex: Lexicon, keep: list[str]) -> DataFrame:
    buckets = F.array(*[F.struct(F.lit(p).alias("bucket_pos"), F.lit(n).alias("bucket")) for p, n in lex.buckets])
    z = df.select(*keep, F.inline(F.arrays_zip(buckets.alias("b"), F.col("kw").alias("count"))))
    return z.select(*keep, "b.bucket_pos", "b.bucket", F.col("count").cast("long"))


def keyword_trend_rows(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    rows = with_terms(index_rows(spread(T.snapshot_texts(spark, folder))), "text", lex)
    rows = rows.select(
        "slug",
        "path",
        "timestamp",
        F.substring("timestamp", 1, 4).cast("int").alias("year"),
        capture_local(F.col("timestamp"), zone).alias("dt_local"),
        bucket_counts(F.col("text"), lex).alias("kw"),
    )
    return _explode_buckets(rows, lex, ["slug", "path", "timestamp", "year", "dt_local"])


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored snapshot and bucket, keyword matches in the whole text, with the UTC year."""
    return keyword_trend_rows(spark, folder)


def keyword_trends_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug, UTC year and bucket: snapshots counted and keyword matches summed."""
    rows = keyword_trend_rows(spark, folder)
    return rows.groupBy("slug", "year", "bucket_pos", "bucket").agg(
        F.count(F.lit(1)).alias("snapshots"), F.sum("count").cast("long").alias("total")
    ).select("slug", "year", "bucket_pos", "bucket", "snapshots", "total")


def passage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per page and passage of text: first and last version showing it, when it was dropped, and returns."""
    return P.passage_history(T.snapshot_texts(spark, folder))


def lexicon_candidates(spark: SparkSession, folder: str, top: int = 20, min_passages: int = 5) -> DataFrame:
    """Per lexicon bucket, the words most tied to passages that mention it but missing from the lexicon."""
    terms = T.lexicon(spark, folder)
    return P.lexicon_candidates(T.snapshot_texts(spark, folder), Lexicon.from_dataframe(terms), terms, top, min_passages)


def page_panel_monthly(spark: SparkSession, folder: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """The text in force on every page at each month's end, to compare pages month by month."""
    return monthly_panel(T.snapshot_texts(spark, folder), first, last)


def topic_attention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, source and lexicon bucket: texts, those that mention the topic, and mentions.

    Sets what pages, videos and posts present beside what comments discuss.
    """
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    dated = A.dated_texts(T.snapshot_texts(spark, folder), T.forum_posts(spark, folder), T.forum_comments(spark, folder), T.videos(spark, folder))
    texts = spread(materialize(dated, run_dir(spark, "topic_attention") + "/texts"))
    counted = with_terms(texts, "text", lex).select("month", "source", bucket_counts(F.col("text"), lex).alias("kw"))
    return _explode_buckets(counted, lex, ["month", "source"]).groupBy("month", "source", "bucket_pos", "bucket").agg(
        F.count("*").alias("texts"), F.count_if(F.col("count") > 0).alias("mentioning"), F.sum("count").alias("mentions")
    )


def wording_contrast(spark: SparkSession, folder: str, min_count: int = 10) -> DataFrame:
    """Per word, how much more often pages use it than posts and comments do."""
    public = A.public_texts(T.forum_posts(spark, folder), T.forum_comments(spark, folder), T.videos(spark, folder))
    return A.wording_contrast(T.snapshot_texts(spark, folder), public, min_count)
