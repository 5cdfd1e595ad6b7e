"""Hard negatives against brute force on small made-up vectors with ties and odd rows."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, _row string"


def _expected(rows, k=5):
    usable = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = set()
    for a, (label, vector) in usable.items():
        if a % 10:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in usable.items() if len(v) == len(vector)}

        def first(ids):
            return sorted(ids, key=lambda i: (-scores[i], i))[:k]

        for p in first(i for i in scores if i != a and usable[i][0] == label):
            near = [i for i in scores if usable[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(first(near), 1)}
    return out


@pytest.mark.parametrize("block, read", [(1 << 14, 64), (40, 4)])
def test_hard_negatives(spark, monkeypatch, block, read):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 4)
    monkeypatch.setattr(hard_negatives, "FIRST_READ", read)
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), (rng.integers(-3, 4, 6) / 16).tolist(), 0, None) for i in range(300)]
    rows += [(1000 + i, i % 2, [1.0, 0.001 * i, 0.0, 0.0, 0.0, 0.0], 0, None) for i in range(12)]
    nan, inf = float("nan"), float("inf")
    rows += [(2000, 1, None, 0, None), (2010, None, [1.0] * 6, 0, None), (2020, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0, None), (None, 1, [1.0] * 6, 0, None)]
    rows += [(2030, 1, [nan] * 6, 0, None), (2040, 1, [inf] * 6, 0, None), (2050, 1, [0.0] * 6, 0, None)]
    rows += [(2060, 1, [1.0, 1.0], 0, None), (2061, 1, [1.0, 0.5], 0, None), (2062, 2, [1.0, 0.5], 0, None), (2070, 1, [], 0, None), rows[10]]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == _expected(rows)


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_reading_stops_early_without_changing_the_result():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 20, (5000, 3)))
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), vectors)
    anchor, looked_at = vectors[7], []
    allowed = np.ones(5000, bool)
    lists.vectors = _Counting(vectors, looked_at)
    ((at, scores),) = lists.search(anchor, allowed, np.array([[-np.inf, np.inf]]), 5)
    exact = vectors @ anchor
    assert at.tolist() == sorted(range(5000), key=lambda i: (-exact[i], i))[:5] and scores.tolist() == exact[at].tolist()
    assert sum(looked_at) < 2500


def test_lists_are_not_read_on_for_a_few_rows():
    vectors = np.floor(np.random.default_rng(2).normal(0, 20, (5000, 40)))
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000), vectors)
    read = []
    lists.order = _Counting(lists.order, read)
    ((at, scores),) = lists.search(vectors[7], np.ones(5000, bool), np.array([[-np.inf, np.inf]]), 5)
    exact = vectors @ vectors[7]
    assert at.tolist() == sorted(range(5000), key=lambda i: (-exact[i], i))[:5] and scores.tolist() == exact[at].tolist()
    assert sum(read) < vectors.size / 4


def test_positives_are_looked_for_in_their_label_alone(monkeypatch):
    lengths = []
    search = hard_negatives.SortedLists.search
    monkeypatch.setattr(hard_negatives.SortedLists, "search", lambda self, *a: lengths.append(len(self.ids)) or search(self, *a))
    rows = [{"vec_id": i, "label": i % 4, "embedding": [i / 64, 1.0]} for i in range(40)]
    anchors = [{**rows[4], "positives": []}, {"vec_id": 50, "label": 9, "embedding": [1.0, 1.0], "positives": []}]
    got = hard_negatives._search(2, True)(None, pa.Table.from_pylist(rows), pa.Table.from_pylist(anchors))
    assert [(r["anchor_id"], r["found_id"]) for r in got.to_pylist()] == [(4, 36), (4, 32)]
    assert lengths == [10, 0]


@pytest.mark.parametrize("size, kind", [(1, np.float32), (8, np.float64), (1e5, np.int64)])
def test_scores_are_exact_in_the_smallest_type(size, kind):
    values = (size * np.random.default_rng(3).uniform(-1, 1, (300, 64))).tolist()
    vectors = hard_negatives._matrix(pa.chunked_array([values]), len(values))
    whole = [[math.floor(256 * x) for x in v] for v in values]
    exact = [sum(x * y for x, y in zip(whole[5], v)) for v in whole]
    ((at, scores),) = hard_negatives.SortedLists(np.arange(300), np.zeros(300), vectors).search(vectors[5], np.ones(300, bool), np.array([[-np.inf, np.inf]]), 9)
    assert vectors.dtype == kind
    assert at.tolist() == sorted(range(300), key=lambda i: (-exact[i], i))[:9] and [int(x) for x in scores] == [exact[i] for i in at]


def test_vectors_without_components_all_tie():
    lists = hard_negatives.SortedLists(np.arange(200), np.zeros(200), np.zeros((200, 0)))
    ((at, scores),) = lists.search(np.zeros(0), np.arange(200) >= 150, np.array([[-np.inf, np.inf]]), 3)
    assert at.tolist() == [150, 151, 152] and scores.tolist() == [0, 0, 0]


class _Counting:
    """An array that notes how many rows or entries are taken from it."""

    def __init__(self, values, counts):
        self.values, self.counts = values, counts

    def __getitem__(self, wanted):
        taken = self.values[wanted]
        self.counts.append(len(wanted) if isinstance(wanted, np.ndarray) else taken.size)
        return taken
