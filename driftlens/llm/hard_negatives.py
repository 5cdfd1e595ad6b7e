"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A hard negative of an anchor and one of its positives has another label, yet is almost as close to
the anchor as the positive, and not closer.  The vectors are dealt to blocks, and every block meets
every group of anchors.  A block keeps one sorted list per dimension; where positives are looked for,
each label has lists of its own, so that no row of another label is read.  For an anchor the lists are
read from the end that its sign prefers, new rows are scored exactly, and reading stops once no
unread row can reach any of the anchor's windows, or once so few are left that they are scored at once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.llm.storage import stored
from driftlens.session import ship_package

SCALE = 256
POSITIVES = NEGATIVES = 5
# A negative scores at least this percentage of its positive.
CLOSE = 80
# Vectors of a block and anchors of a group: what one task holds.
BLOCK, ANCHORS = 1 << 14, 1 << 14
FIRST_READ = 64

SEARCHED = "anchor_id long, window int, found_id long, score long"


class SortedLists:
    """Vectors of a block with their labels, and the order of each dimension's values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id]
        n = len(ids)
        up = np.argsort(self.vectors, axis=0, kind="stable").T
        self.order = np.stack([up, up[:, ::-1]])
        # How deep the lists are read before each look at the threshold, and the values found there.
        self.depths = [*(FIRST_READ << i for i in range(64) if FIRST_READ << i < n), n]
        values = np.take_along_axis(self.vectors.T[None], self.order, axis=2) if n else self.vectors.T[None]
        self.last = values[:, :, np.array(self.depths) - 1] if n else None

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every window (least and greatest score) the ``k`` best allowed rows: places and scores.

        Higher scores come first, equal ones by id.
        """
        best = [(np.zeros(0, int), np.zeros(0, anchor.dtype)) for _ in windows]
        if not len(self.ids):
            return best
        side = (anchor >= 0).astype(int)
        dims = np.arange(len(anchor))
        threshold = anchor @ self.last[side, dims]
        unread = np.ones(len(self.ids), bool)
        start, left = 0, len(unread)
        for depth, bound in zip(self.depths, threshold):
            if depth == len(unread) or left <= depth - start:
                # To score the rows that are left costs less than to read on in every list.
                new, left = unread, 0
            else:
                new = np.zeros(len(unread), bool)
                new[self.order[side, dims, start:depth]] = True
                new &= unread
                unread ^= new
                left -= np.count_nonzero(new)
            rows = np.flatnonzero(new & allowed)
            scores = self.vectors[rows] @ anchor
            for i, (low, high) in enumerate(windows):
                fits = (scores >= low) & (scores <= high)
                if fits.any():
                    at, score = np.append(best[i][0], rows[fits]), np.append(best[i][1], scores[fits])
                    first = np.lexsort((at, -score))[:k]
                    best[i] = at[first], score[first]
            # Strictly below: a row that ties with the last one might have the smaller id.
            if not left or all(bound < (found[1][-1] if len(found[1]) == k else low) for found, (low, _) in zip(best, windows)):
                break
            start = depth
        return best


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    """Vectors as whole numbers, in the first type that holds all their scores exactly."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(SCALE * flat).reshape(n, -1)
    most = whole.shape[1] * np.abs(whole).max(initial=0) ** 2
    for limit, kind in ((2**24, np.float32), (2**53, np.float64), (2**63, np.int64)):
        if most < limit:
            return whole.astype(kind, copy=False)
    raise OverflowError("scores of these vectors do not fit 64 bits")


def _search(k: int, same_label: bool):
    """One block against one group of anchors."""

    def run(_, block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(anchors):
            vectors = _matrix(pa.chunked_array([*block["embedding"].chunks, *anchors["embedding"].chunks]), len(block) + len(anchors))
            rows = block["vec_id"].to_numpy(), block["label"].to_numpy(), vectors[: len(block)]
            anchor_labels = anchors["label"].to_pylist()
            if same_label:
                of_label = {label: SortedLists(*(column[rows[1] == label] for column in rows)) for label in set(anchor_labels)}
            else:
                of_label = dict.fromkeys(anchor_labels, SortedLists(*rows))
            for anchor, vector, label, positives in zip(
                anchors["vec_id"].to_pylist(), vectors[len(block) :], anchor_labels, anchors["positives"].to_pylist()
            ):
                lists = of_label[label]
                if same_label:
                    allowed, windows = lists.ids != anchor, np.array([[-np.inf, np.inf]])
                else:
                    allowed, windows = lists.labels != label, np.array([[-(-CLOSE * p // 100), p] for p in positives])
                for window, (at, scores) in enumerate(lists.search(vector, allowed, windows, k)):
                    found.append((np.full(len(at), anchor), np.full(len(at), window, np.int32), lists.ids[at], scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor_id", "window", "found_id", "score"])

    return run


def _best(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every anchor's windows over all blocks, with their rank."""
    keys = ["_size", "_block", "_group"]
    found = blocks.groupBy(keys).cogroup(anchors.groupBy(keys)).applyInArrow(_search(k, same_label), SEARCHED)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``embeddings`` has vec_id (long), label and embedding (array of numbers); ``is_anchor`` chooses the
    anchors by vec_id.  Components count in whole 256ths, rounded down, and a score is the inner
    product of two such vectors.  An anchor's positives are the best ``positives`` rows of its label;
    each of them gets the best ``negatives`` rows of other labels that score at most as much as the
    positive and at least 80 % of it.  Equal scores go by vec_id.  Fewer partners give fewer rows.

    Rows without id, label or vector, or with a null, infinite or undefined component, take no part;
    of rows that repeat an id the least one counts; vectors of different lengths never meet; other
    columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_row")).select("vec_id", "_row.*")
    rows = stored(rows.withColumn("_size", F.size("embedding")), "hard_negatives/vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    blocks, groups = ceil(size["rows"] / BLOCK) or 1, ceil(size["anchors"] / ANCHORS) or 1

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    dealt = rows.select("*", part(blocks).alias("_block"), all_of(groups).alias("_group"))
    # New names for Spark, which could not tell the two sides of a self-join apart.
    anchors = rows.where(is_anchor).toDF(*rows.columns).select("*", part(groups).alias("_group"))

    def everywhere(chosen: DataFrame) -> DataFrame:
        return chosen.select("*", all_of(blocks).alias("_block"))

    near = _best(dealt, everywhere(anchors.withColumn("positives", F.array().cast("array<long>"))), positives, True)
    near = stored(near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "found_id", "score"))).alias("_near")), "hard_negatives/positives")
    with_near = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).select(*anchors.columns, F.col("_near.score").alias("positives"))
    found = _best(dealt, everywhere(with_near), negatives, False).join(near, "anchor_id")
    positive = F.element_at("_near", F.col("window") + 1)
    return found.select(
        "anchor_id", positive["found_id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
