"""Readers of the input tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers return lazy DataFrames;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tracked_pages",
    "captures",
    "fetches",
    "snapshot_texts",
    "lexicon",
    "forum_posts",
    "forum_comments",
    "videos",
    "watchlist",
    "collection_runs",
    "video_scrapes",
)

CAPTURE_COLUMNS = ("url", "timestamp", "statuscode", "archive_url", "mimetype", "digest", "length")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def tracked_pages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "tracked_pages")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "captures")


def fetches(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "fetches")


def snapshot_texts(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "snapshot_texts")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "lexicon")


def forum_posts(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "forum_posts")


def forum_comments(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "forum_comments")


def videos(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "videos")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "watchlist")


def collection_runs(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "collection_runs")


def video_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "video_scrapes")
