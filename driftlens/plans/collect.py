"""Collection job: from archive listings and fetched bodies to the snapshot index and store.

Steps: captures of tracked pages in range -> one sampled capture per path and month -> the body
downloaded for it -> labelled text and taglines -> index rows; bodies and texts go to the store.
Sampling happens before any body is touched, so only sampled pages are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.text import char_length, path_slug, text_hash
from driftlens.functions.times import DEFAULT_ZONE, capture_instant, capture_local
from driftlens.operators import fetch as FE
from driftlens.operators import pages as P
from driftlens.operators import runs as R
from driftlens.operators.history import sample_snapshots
from driftlens.operators.partitioning import shuffle_partitions
from driftlens.session import run_dir
from driftlens.sinks.index import INDEX_COLUMNS, artifact_paths, read_index_csv, write_index_csv
from driftlens.sinks.tables import materialize
from driftlens.sources import captures as CS
from driftlens.sources import tables as T


def collected_snapshots(
    spark: SparkSession,
    folder: str,
    mode: str = "monthly",
    zone: str = DEFAULT_ZONE,
    start: str = CS.DEFAULT_START,
    end: str = CS.DEFAULT_END,
) -> tuple[DataFrame, DataFrame]:
    """Index rows with text and html of sampled captures, and the sampled captures without a body.

    Captures from ``start`` to ``end`` (``yyyyMMdd``) are sampled ``yearly``, ``quarterly`` or
    ``monthly``; any other mode takes them all.
    """
    scan = CS.capture_scan(T.captures(spark, folder), T.tracked_pages(spark, folder), start, end)
    sampled = sample_snapshots(scan, mode)
    bodies = FE.capture_bodies(sampled.select("path", "timestamp", "archive_url"), T.fetches(spark, folder))
    good = bodies.where(F.col("ok"))
    rejects = bodies.where(~F.col("ok")).select("archive_url", "path", "timestamp", "reason")
    parsed = P.parse_pages(good.repartition(shuffle_partitions(good)), ("archive_url", "path", "timestamp", "html"))
    slug = path_slug(F.col("path"))
    html_path, text_path = artifact_paths(slug, F.col("timestamp"))
    rows = parsed.select(
        "path",
        slug.alias("slug"),
        "timestamp",
        "archive_url",
        html_path.alias("html_path"),
        text_path.alias("text_path"),
        P.page_text(F.col("archive_url")).alias("text"),
        P.taglines().alias("taglines"),
        "html",
    ).select(
        "*",
        text_hash(F.col("text")).alias("text_hash"),
        char_length(F.col("text")).alias("chars"),
        capture_instant(F.col("timestamp")).alias("dt_utc"),
        capture_local(F.col("timestamp"), zone).alias("dt_local"),
    )
    return rows, rejects


def snapshot_index(spark: SparkSession, folder: str) -> DataFrame:
    """One index row per sampled capture with a body: labelled-text fingerprint, taglines and times."""
    rows, _ = collected_snapshots(spark, folder)
    return rows.select(*INDEX_COLUMNS)


def web_history_collect(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    mode: str = "monthly",
    start: str = CS.DEFAULT_START,
    end: str = CS.DEFAULT_END,
) -> DataFrame:
    """Run the collection over a date range with a sampling mode: store bodies and texts, write the index CSV and the rejects; return the index.

    The store is Parquet partitioned by capture year (``store``); the index is CSV (``index``);
    sampled captures without a usable body are listed with their reason (``rejects``).
    """
    out = out or run_dir(spark, "web_history_collect")
    rows, rejects = collected_snapshots(spark, folder, mode, start=start, end=end)
    rows.select(
        "slug", "timestamp", "path", "archive_url", "html", "text", "taglines",
        F.substring("timestamp", 1, 4).alias("year"),
    ).write.partitionBy("year").parquet(f"{out}/store")
    rejects.write.parquet(f"{out}/rejects")
    stored = spark.read.parquet(f"{out}/store")
    index = stored.select(
        "path", "slug", "timestamp", "archive_url", "text", "taglines",
    )
    html_path, text_path = artifact_paths(F.col("slug"), F.col("timestamp"))
    index = index.select(
        "path",
        "slug",
        "timestamp",
        "archive_url",
        html_path.alias("html_path"),
        text_path.alias("text_path"),
        text_hash(F.col("text")).alias("text_hash"),
        char_length(F.col("text")).alias("chars"),
        "taglines",
        capture_instant(F.col("timestamp")).alias("dt_utc"),
        capture_local(F.col("timestamp")).alias("dt_local"),
    )
    write_index_csv(index.orderBy("slug", "timestamp"), f"{out}/index")
    return read_index_csv(spark, f"{out}/index")


def web_history_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For every collection run, the captures that its settings ask for and the bodies fetched in it.

    Stores them below ``out`` by run and outcome (``captures``), and lists those without a body with
    their run and outcome (``rejects``).
    """
    out = out or run_dir(spark, "web_history_runs")
    runs = T.collection_runs(spark, folder)
    wanted = materialize(R.wanted_captures(runs, T.captures(spark, folder), T.tracked_pages(spark, folder)), f"{out}/wanted")
    found = R.run_bodies(runs, wanted, T.fetches(spark, folder))
    found.write.partitionBy("run_id", "outcome").parquet(f"{out}/captures")
    stored = spark.read.schema(found.schema).parquet(f"{out}/captures")
    stored.where("outcome <> 'ok'").drop("html").write.parquet(f"{out}/rejects")
    return stored.select(*found.columns)
