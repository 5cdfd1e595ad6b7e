"""Fitting a small model in one task on a bounded sample of labelled rows."""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample(rows: DataFrame, label: str, per_label: int, *key: str | Column) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all of a rarer one; never over twice that.

    Rows with equal ``key`` count once, so copies cannot crowd out anything else.  The choice follows
    a hash of ``key``, so it is the same in every run.  Only labels and hashes are moved to choose.
    """
    rows = rows.where(F.col(label).isNotNull()).withColumn("_key", F.xxhash64(*key))
    keys = rows.select(label, "_key").distinct()
    counts = keys.groupBy(label).agg(F.count("*").alias("_n"))
    share = F.pmod("_key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per label, and a model holds weights for each of them: small enough to send.
    picked = keys.join(F.broadcast(counts), label).where(share * F.col("_n") < per_label).drop("_n")
    picked = picked.withColumn("_place", F.row_number().over(Window.partitionBy(label).orderBy("_key"))).where(F.col("_place") <= 2 * per_label)
    return rows.join(F.broadcast(picked.drop("_place")), [label, "_key"]).dropDuplicates([label, "_key"]).select(*[c for c in rows.columns if c != "_key"])


def fit(rows: DataFrame, train: Callable[[pa.Table], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """``train`` of the whole table, run in one executor task; only the arrays it returns travel."""
    def run(batches):
        held = [b for b in batches if len(b)]
        out = io.BytesIO()
        np.savez(out, **(train(pa.Table.from_batches(held)) if held else {}))
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()])], ["model"])

    packed = rows.coalesce(1).mapInArrow(run, "model binary").first()
    if packed is None:
        return {}
    with np.load(io.BytesIO(packed["model"])) as found:
        return dict(found)
