"""Writing tables to shared storage and reading them back.

Writing a result once and reading it back cuts the lineage: later steps and retries start from
the stored files instead of recomputing the whole plan, and a lost executor costs only its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return a DataFrame over the files."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
