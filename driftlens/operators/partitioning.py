"""Partition layout for CPU-heavy text steps.

Text parsing, regular-expression counting and diffing cost far more per row than they cost to
move, so those steps want many partitions.  Two helpers give them that:

* ``clustered`` hash-partitions by the grouping keys with an explicit partition count before a
  grouped step; the aggregation reuses that partitioning (one shuffle), and adaptive execution
  keeps the count instead of merging the output into a few large partitions.
* ``spread`` splits a scan that arrived in fewer partitions than the session's shuffle
  partitions (a file with one large row group, say); large inputs already have enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` hash-partitioned by ``cols`` into the session's shuffle-partition count."""
    return df.repartition(shuffle_partitions(df), *[F.col(c) for c in cols])


def spread(df: DataFrame) -> DataFrame:
    """``df`` in at least the session's shuffle-partition count of partitions."""
    n = shuffle_partitions(df)
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
