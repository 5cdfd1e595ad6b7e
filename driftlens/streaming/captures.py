"""Streaming ingest of archive listings into a capture table without repeated rows.

The listing arrives as Parquet files in a folder.  The stream drops rows equal on all seven
columns (nulls equal) with Structured Streaming's ``dropDuplicates``: the rows seen so far live in
the state store, hash-partitioned by row across the shuffle partitions and versioned in the
checkpoint, so a micro-batch costs what it brings rather than the size of the table, and the state
partitions of a lost executor are rebuilt from the checkpoint.  The Parquet file sink commits each
batch in its log (``_spark_metadata``), so a batch re-run after a failure is published once, and the
checkpoint records which files were read: a stop and restart neither loses nor repeats rows.
Late rows are kept: there is no watermark, as no row is ever too old to belong to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

CAPTURE_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("timestamp", StringType()),
        StructField("statuscode", StringType()),
        StructField("archive_url", StringType()),
        StructField("mimetype", StringType()),
        StructField("digest", StringType()),
        StructField("length", LongType()),
    ]
)
COLUMNS = [f.name for f in CAPTURE_SCHEMA.fields]

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keeps the seen rows on executor disk instead of executor memory; the state grows with the table.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start ingesting every Parquet file now in ``source`` into ``table``; stops when caught up.

    The state store is RocksDB unless the session names another provider.  The number of state
    partitions is the session's shuffle-partition count when the checkpoint is first created.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source).select(*COLUMNS).dropDuplicates(COLUMNS)
    return (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def ingest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Run the ingest until every file present in ``source`` has been processed."""
    q = start_ingest(spark, source, table, checkpoint, files_per_batch)
    q.awaitTermination()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested capture table: only the files of committed batches."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(table).select(*COLUMNS)
