"""Restarting the web-history job from saved results.

A saved index is reused only when every artifact it names is present in the snapshot store; one
missing artifact invalidates it and the collection runs again.  Either way the report stage runs on
the resulting snapshot texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.keywords import Lexicon
from driftlens.operators import history as H
from driftlens.plans.collect import web_history_collect
from driftlens.sinks.index import read_index_csv
from driftlens.sources import tables as T


def missing_artifacts(index: DataFrame, store: DataFrame) -> DataFrame:
    """Index rows whose stored text or HTML is gone: one row per missing artifact.

    ``store`` holds ``(slug, timestamp, html, text)``; an artifact is missing when the store has no
    row for the capture or the value is null.  The check is an anti-join per artifact kind.
    """
    wanted = index.select(
        "path",
        "slug",
        "timestamp",
        F.explode(
            F.array(
                F.struct(F.lit("html").alias("artifact"), F.col("html_path").alias("artifact_path")),
                F.struct(F.lit("text").alias("artifact"), F.col("text_path").alias("artifact_path")),
            )
        ).alias("a"),
    ).select("path", "slug", "timestamp", "a.artifact", "a.artifact_path")
    present = store.select(
        "slug",
        "timestamp",
        F.explode(
            F.array(
                F.when(F.col("html").isNotNull(), F.lit("html")),
                F.when(F.col("text").isNotNull(), F.lit("text")),
            )
        ).alias("artifact"),
    ).where(F.col("artifact").isNotNull())
    return wanted.join(present, ["slug", "timestamp", "artifact"], "left_anti")


def stored_snapshots(index: DataFrame, store: DataFrame) -> DataFrame:
    """Snapshot texts of a reusable index, shaped like the stored snapshot table."""
    s = store.select("slug", "timestamp", "text")
    return index.join(s, ["slug", "timestamp"]).select(
        "path", "timestamp", "archive_url", "text", "taglines", F.col("dt_utc").alias("collected_at")
    )


def web_history_rerun_from(
    spark: SparkSession, folder: str, index_path: str, store_path: str, out: str
) -> DataFrame:
    """Reuse the saved index at ``index_path`` with its store, or collect again; then report.

    Returns the pair report with ``source`` telling which path was taken (``saved`` or
    ``collected``).
    """
    saved = read_index_csv(spark, index_path)
    reuse = False
    if not saved.isEmpty():
        try:
            store = spark.read.parquet(store_path)
            reuse = missing_artifacts(saved, store).isEmpty()
        except Exception:
            reuse = False
    if reuse:
        snapshots = stored_snapshots(saved, spark.read.parquet(store_path))
        source = "saved"
    else:
        web_history_collect(spark, folder, f"{out}/collect")
        stored = spark.read.parquet(f"{out}/collect/store")
        snapshots = stored.select(
            "path", "timestamp", "archive_url", "text", "taglines", F.current_timestamp().alias("collected_at")
        )
        source = "collected"
    lex = Lexicon.from_dataframe(T.lexicon(spark, folder))
    report = H.with_delta_columns(H.pair_report(snapshots, lex), lex)
    return report.withColumn("source", F.lit(source))
