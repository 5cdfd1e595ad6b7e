"""Look-back over ordered rows without putting one key into one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task, and a
look-back across a whole table runs in a single task.  Here rows are windowed per ``(key, bucket)``
where the bucket is a coarse prefix of the order (a day of a timestamp, say), so a hot key spreads
over many tasks.  The first rows of a bucket borrow their predecessors from a small table holding
the last ``k`` rows of every bucket; its size is bounded by the number of buckets, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.operators.partitioning import clustered


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    values: Sequence[str],
    k: int = 1,
    prefix: str = "_prev",
) -> DataFrame:
    """Add struct columns ``{prefix}1`` .. ``{prefix}k`` holding ``values`` of the 1st .. k-th
    preceding row within ``keys`` in ascending ``order`` (null when there is none).

    ``order`` must be unique within ``keys`` and ``bucket`` must not decrease along ``order``.
    With ``bucket=None`` the frame must already carry ``_bkt`` and be partitioned by it.
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    rec = F.struct(*[F.col(c) for c in values])
    if bucket is None:
        # Already partitioned by (keys, _bkt), e.g. by ``snapshot_versions``: no new shuffle.
        b = df
    else:
        b = clustered(df.withColumn("_bkt", bucket), *part)

    w = Window.partitionBy(*part).orderBy(*order)
    wd = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    b = b.withColumn("_pos", F.row_number().over(w))
    for j in range(1, k + 1):
        b = b.withColumn(f"_lag{j}", F.lag(rec, j).over(w))
    # Stored once: both the bucket tails and the final join read it, and a lost executor only
    # costs its own partitions of the stored copy.
    b = b.withColumn("_rpos", F.row_number().over(wd)).checkpoint()

    # Last k rows of every bucket, oldest first; one small row per bucket.
    last = [
        F.first(F.when(F.col("_rpos") == r, rec), ignorenulls=True) for r in range(k, 0, -1)
    ]
    tails = (
        b.where(F.col("_rpos") <= k)
        .groupBy(*part)
        .agg(F.filter(F.array(*last), lambda x: x.isNotNull()).alias("_tail"))
    )
    wb = Window.partitionBy(*keys).orderBy("_bkt") if keys else Window.orderBy("_bkt")
    borrowed = tails.select(
        *part, F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-k, -1))).alias("_in")
    ).select(*part, F.slice(F.col("_in"), F.greatest(F.size("_in") - k + 1, F.lit(1)), k).alias("_in"))

    # The tail table has one row per bucket; adaptive execution broadcasts it when its measured
    # size allows and shuffles it otherwise.
    out = b.join(borrowed, part, "left")
    for j in range(1, k + 1):
        out = out.withColumn(
            f"{prefix}{j}",
            F.when(F.col("_pos") > j, F.col(f"_lag{j}")).otherwise(
                F.try_element_at(F.col("_in"), -(F.lit(j) - F.col("_pos") + 1))
            ),
        )
    helper = ["_bkt", "_pos", "_rpos", "_in"] + [f"_lag{j}" for j in range(1, k + 1)]
    return out.drop(*helper)


def with_ordinal(df: DataFrame, keys: Sequence[str], order: str, bucket: Column) -> DataFrame:
    """Number the rows of each key from 0 in ascending ``order`` (``_ordinal``) and add the following
    row's ``order`` (``_next``, null for the last one).

    ``order`` must be unique within ``keys`` and ``bucket`` must not decrease along it.  Rows are
    numbered per (key, bucket); a table with one row per bucket says where each bucket starts.
    """
    part = [*keys, "_bkt"]
    by_time = Window.partitionBy(*part).orderBy(order)
    inside = clustered(df.withColumn("_bkt", bucket), *part).select(
        "*", (F.row_number().over(by_time) - 1).alias("_place"), F.lead(order).over(by_time).alias("_inside")
    )
    sizes = df.groupBy(*keys, bucket.alias("_bkt")).agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bkt")
    starts = sizes.select(
        *part,
        F.coalesce(F.sum("_rows").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_bucket).alias("_after"),
    )
    return inside.join(starts, part).select(
        *df.columns, (F.col("_before") + F.col("_place")).alias("_ordinal"), F.coalesce("_inside", "_after").alias("_next")
    )


def global_position(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Add the 1-based position of every row in a total order over the whole table.

    Rows are range-partitioned and sorted by ``order``; each row's position is its index inside
    its partition plus the number of rows in all earlier partitions.  Only the per-partition
    counts (one row per partition) meet in one place, never the rows.  The sorted table is
    checkpointed so both passes see the same partitions.
    """
    # A random last key spreads rows that tie on the whole order (repeated copies) over range
    # partitions; tied rows may take their consecutive positions in any order.
    keyed = df.withColumn("_tie", F.rand(17))
    full = list(order) + [F.col("_tie")]
    ranked = (
        keyed.repartitionByRange(*full)
        .sortWithinPartitions(*full)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    start = ranked.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = start.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    out = ranked.join(F.broadcast(offsets), "_pid")
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    return out.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_first", "_before", "_tie")
