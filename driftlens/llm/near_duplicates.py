"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles.  A sketch deals the shingle hashes to buckets
and keeps of each bucket's least hash only the number of leading zeros and a few mantissa bits.
Bands of registers propose groups of documents; inside a group the Jaccard similarity is estimated
from the registers (corrected for registers that agree by chance) and, where that estimate leaves a
link possible, computed on the full sets.  Sets with fewer shingles than there are buckets fill
many registers from a few hashes, which makes the estimate too rough; they are always compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.components import connected_components
from driftlens.llm.hashing import as_bytes, ascii_lower, grams, mix, word_hashes
from driftlens.llm.storage import free_name, partitions, stored
from driftlens.session import ship_package

BANDS, ROWS = 32, 5
BUCKETS = BANDS * ROWS
MANTISSA_BITS = 8
# Two different minima agree in leading zeros with probability 1/3 and in the mantissa with 2**-8.
CHANCE = 1 / (3 * 2**MANTISSA_BITS)
# Work unit of one comparison task; larger groups are compared block against block.
BLOCK_SHINGLES, BLOCK_SETS = 2_000_000, 4_000

# Per bucket, the rank of every other one as its stand-in; its own register comes first.
_RANK = np.random.Generator(np.random.PCG64(7)).permuted(np.tile(np.arange(1, BUCKETS + 1, dtype=np.int16), (BUCKETS, 1)), axis=1)
np.fill_diagonal(_RANK, 0)
_SEEDS = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    codes = word_hashes(ascii_lower(as_bytes(text)))
    return np.unique(grams(codes, min(words, len(codes)))) if len(codes) else codes


def set_id(values: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes()) - 2**63


def registers(values: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty shingle set: per bucket leading zeros and mantissa bits.

    An empty bucket takes over the register of the first full one in an order of its own, which is
    the same for all documents, so that small sets compare as well as large ones.
    """
    scaled = (values >> np.uint64(32)) * np.uint64(BUCKETS)
    bucket = (scaled >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    mantissa, exponent = np.frexp((scaled[first] & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5)
    out = np.full(BUCKETS, -1, np.int64)
    out[bucket[first]] = ((32 - exponent) << MANTISSA_BITS) + ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    full = bucket[first]
    if len(full) < BUCKETS:
        out = out[full[_RANK[:, full].argmin(1)]]
    return out.astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    return mix((sketch.astype(np.uint64) * _SEEDS).reshape(BANDS, ROWS).sum(1, dtype=np.uint64) + _SEEDS[:BANDS]).view(np.int64)


def _sketches(words: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                values = shingles(text.as_py(), words)
                rows.append((set_id(values), len(values), band_keys(registers(values))) if len(values) else (0, 0, ()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.list_(pa.int64())),
            ], ["doc_id", "text_hash", "set_id", "n_shingles", "bands"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component label of each set, linking sets whose Jaccard similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sketches = np.stack([registers(s) for s in sets])
    share = percent / 100
    least = share - 4 * np.sqrt(share * (1 - share) / BUCKETS)
    label, seen = np.arange(len(sets)), np.zeros(codes.max() + 1, bool)
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        # The smaller set's share of the larger one bounds the similarity.
        smaller, larger = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        fits = 100 * smaller >= percent * larger
        rest, smaller = rest[fits], smaller[fits]
        agree = (sketches[rest] == sketches[i]).mean(1)
        rest = rest[(smaller < BUCKETS) | ((agree - CHANCE) / (1 - CHANCE) >= least)]
        if not len(rest):
            continue
        own = codes[starts[i] : starts[i + 1]]
        seen[own] = True
        common = np.array([np.count_nonzero(seen[codes[starts[j] : starts[j + 1]]]) for j in rest])
        seen[own] = False
        near = rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]
        if len(near):
            merged = np.append(label[near], label[i])
            label[np.isin(label, merged)] = merged.min()
    return label


def _group_links(words: int, percent: int):
    def solve(members: dict):
        ids = sorted(members)
        label = linked([members[i] for i in ids], percent)
        return [(i, ids[k]) for i, k in zip(ids, label) if i != ids[k]]

    def run(batches):
        key, members = None, {}
        for batch in batches:
            found = []
            for *now, want, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if now != key:
                    found += solve(members) if len(members) > 1 else []
                    key, members = now, {}
                if want not in members and set_id(values := shingles(text, words)) == want:
                    members[want] = values
            yield _edge_batch(found)
        yield _edge_batch(solve(members) if len(members) > 1 else [])

    return run


def _edge_batch(found: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: one row per row of ``documents`` (doc_id, text).

    Two documents are linked when their sets of ``words``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` per cent, confirmed on the full sets.  Returns
    doc_id, text_hash (``xxhash64`` of the text, null counts as empty), n_shingles, root (a number
    that each group has for itself, null without words), component_id (the least doc_id reachable
    over links) and kept (doc_id = component_id).  Texts without words
    are linked with nothing; repeated rows are reported once each; other columns are ignored.

    A pair at exactly 80 % shares no band with a probability of about 3 in a million.  Identical
    sets count once in every comparison, so groups of copies cost no more than one document.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = stored(rows.mapInArrow(
        _sketches(words), "doc_id long, text_hash long, set_id long, n_shingles long, bands array<long>"
    ), "near-duplicates")

    bands = sketched.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("set_id").alias("b"), F.max("set_id").alias("other")).where("b <> other")
    candidates = bands.join(buckets, "band").select(F.col("set_id").alias("a"), "b")
    groups = connected_components(candidates, "near-duplicates")
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    chosen = (
        sketched.join(groups, sketched.set_id == groups.node)
        .groupBy("root", "set_id").agg(F.min("n_shingles").alias("n"), F.min(F.struct("doc_id", "text_hash")).alias("doc"))
    )
    sizes = chosen.groupBy("root").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)
    ).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks")).cast("int")
    dealt = chosen.join(sizes, "root").withColumn("own", block).withColumn(
        "other", F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> own))"))
    ).select("doc.*", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id")
    texts = rows.withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    members = texts.join(
        dealt.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    ).select("root", "i", "j", "set_id", "text")
    links = (
        members.repartition(partitions(documents), "root", "i", "j").sortWithinPartitions("root", "i", "j")
        .mapInArrow(_group_links(words, percent), "a long, b long")
    )
    found = connected_components(links, "near-duplicates")

    placed = sketched.drop("bands").join(found, F.col("set_id") == F.col("node"), "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id"))
    )
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", "text_hash", "n_shingles", "root", F.coalesce("least", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of every group of near duplicates, the one with the least doc_id.

    Texts without words are no duplicates of each other and stay, but for repeated rows.
    """
    found = near_duplicates(documents, words, percent)
    first = found.where("kept and root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).select("row.*")
    chosen = stored(first.unionByName(found.where("root is null").select("doc_id", "text_hash").distinct()), "near-duplicates")
    key = free_name(documents, "hash")
    keyed = documents.withColumn(key, F.xxhash64(F.coalesce("text", F.lit(""))))
    same = F.col(key).eqNullSafe(chosen["text_hash"]) & documents["doc_id"].cast("long").eqNullSafe(chosen["doc_id"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
