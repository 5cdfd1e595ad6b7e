"""Batches with little padding: optimal length buckets and a token budget.

Documents become pieces of at most ``max_tokens``; a batch holds pieces of one bucket, all padded to
the bucket's length.  Dynamic programming over the histogram of all lengths places the bucket limits
where the total padding is least.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.quality_rules import words
from driftlens.operators.sequence import global_position

MAX_TOKENS = 2_048
BUCKETS = 8
BATCH_TOKENS = 16_384


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Ascending padded lengths, at most ``buckets`` of them, with the least total padding.

    ``lengths`` are distinct and ascending; the last one is always a limit.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # cost[j]: least padded total of the first j lengths with the buckets used so far.
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0.0
        for j in range(1, n + 1):
            padded = cost[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            cut[j] = padded.argmin()
            new[j] = padded[cut[j]]
        cost = new
        choices.append(cut)
    limits, j = [], n
    for cut in reversed(choices):
        if j:
            limits.append(int(lengths[j - 1]))
            j = cut[j]
    return limits[::-1]


def pack(documents: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per piece of every row of ``documents`` (doc_id, text), with its bucket and batch.

    Returns doc_id, piece (from 0), first_token, n_tokens, bucket_tokens (length after padding),
    batch_id and slot.  Tokens are words between white space.  A document longer than ``max_tokens``
    gives several pieces that cover it; one without words, or null, gives one piece of no tokens.
    Batches of a bucket are full but for its last; ``batch_tokens`` is the most that one holds after
    padding (a single piece may exceed it).  Repeated rows are packed each; other columns are ignored.
    """
    counted = documents.select("doc_id", F.xxhash64("text").alias("_text"), F.size(words(F.coalesce("text", F.lit("")))).alias("_n"))
    pieces = counted.select("doc_id", "_text", "_n", F.explode(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_n") / max_tokens).cast("int") - 1))
    ).alias("piece")).select(
        "doc_id", "_text", "piece", (F.col("piece") * max_tokens).alias("first_token"),
        F.least(F.lit(max_tokens), F.col("_n") - F.col("piece") * max_tokens).alias("n_tokens"),
    )
    # Placed in order of length, so that each bucket is one stretch of positions.
    placed = global_position(pieces, [F.col("n_tokens"), F.xxhash64("doc_id", "_text", "piece")], "_at")
    # At most max_tokens + 1 rows, whatever the size of the corpus.
    histogram = placed.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    out = "doc_id", "piece", "first_token", "n_tokens", "bucket_tokens", "batch_id", "slot"
    if not histogram:
        return placed.select("doc_id", "piece", "first_token", "n_tokens", *[F.lit(0).cast(t).alias(c) for c, t in zip(out[4:], ("int", "long", "int"))])
    lengths, counts = (np.array([r[k] for r in histogram]) for k in ("n_tokens", "count"))
    rows, at, batch = [], 0, 0
    for limit in bucket_limits(lengths, counts, buckets):
        end = int(counts[lengths <= limit].sum())
        size = max(1, batch_tokens // max(1, limit))
        rows.append((at, end, limit, size, batch))
        batch += -(-(end - at) // size)
        at = end
    kinds = {"_from": "long", "_to": "long", "bucket_tokens": "int", "_size": "int", "_batch": "long"}
    bucket = F.array(*[F.struct(*[F.lit(v).cast(t).alias(c) for v, (c, t) in zip(r, kinds.items())]) for r in rows])
    within = F.col("_at") - 1 - F.col("_from")
    return placed.withColumn("_bucket", F.filter(bucket, lambda b: F.col("_at") <= b["_to"])[0]).select("*", "_bucket.*").select(
        "doc_id", "piece", "first_token", "n_tokens", "bucket_tokens",
        (F.col("_batch") + F.floor(within / F.col("_size"))).alias("batch_id"), (within % F.col("_size")).cast("int").alias("slot"),
    )
