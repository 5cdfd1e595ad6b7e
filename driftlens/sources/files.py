"""Reading text files an earlier run stored as ``<slug>/<timestamp>.txt``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = r"/([^/]+)/([0-9]+)\.txt$"


def snapshot_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``<slug>/<digits>.txt`` file below ``root``: slug, timestamp and the whole text.

    Files are read whole as UTF-8, many small ones to a task, so newlines, tabs and trailing white
    space stay; other file names are ignored and keys come from each file's own path.  The DataFrame
    file sources skip empty files, so Spark's whole-file reader is used, on the JVM throughout: an
    empty file gives an empty text.
    """
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext._jsc.sc()
    string = jvm.org.apache.spark.sql.Encoders.STRING()
    pairs = sc.wholeTextFiles(f"{root.rstrip('/')}/*/*.txt", sc.defaultParallelism())
    rows = spark._jsparkSession.createDataset(pairs, jvm.org.apache.spark.sql.Encoders.tuple(string, string)).toDF()
    files = DataFrame(rows, spark).toDF("file", "text").where(F.col("file").rlike(_NAME))
    return files.select(F.regexp_extract("file", _NAME, 1).alias("slug"), F.regexp_extract("file", _NAME, 2).alias("timestamp"), "text")
