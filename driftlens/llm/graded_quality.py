"""Document quality by ordinal regression on graded ratings.

One set of weights over hashed text features places a document on a line, and ordered thresholds cut
that line into grades (cumulative logistic link).  The model gives the expected grade and the
probability of reaching a given one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.hashing import as_bytes, ascii_lower, grams, word_hashes
from driftlens.llm.training import fit, sample
from driftlens.session import ship_package

PER_GRADE = 4_000
WORDS, SHAPES = 1 << 16, 1 << 11

# Byte classes: lower-case and non-ASCII letters, capitals, digits and white space; the rest as it is.
_SHAPE = np.arange(256, dtype=np.uint64) + np.uint64(1)
_SHAPE[97:123] = _SHAPE[128:] = 98
_SHAPE[65:91] = 66
_SHAPE[48:58] = 49
_SHAPE[9:14] = 33


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of one text: distinct words, shape grams by share, and a repetition rate."""
    data = as_bytes(text)
    lower = ascii_lower(data)
    words = word_hashes(np.where((lower >= 128) | ((lower >= 97) & (lower <= 122)), lower, np.uint8(32)))
    if not len(words):
        return np.array([WORDS + SHAPES]), np.array([1.0])
    distinct = np.unique(words % np.uint64(WORDS)).astype(np.int64)
    shapes = np.bincount((grams(_SHAPE[data], 3) % np.uint64(SHAPES)).astype(np.int64), minlength=SHAPES)
    at = np.flatnonzero(shapes)
    repeated = 1 - len(np.unique(grams(words, min(5, len(words))))) / max(1, len(words) - 4)
    return np.concatenate([distinct, WORDS + at, [WORDS + SHAPES + 1]]), np.concatenate([
        np.full(len(distinct), 0.25), 3 * np.sqrt(shapes[at] / len(data)), [5 * max(0.0, repeated)]
    ])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _train(table: pa.Table, rounds: int = 400, rate: float = 0.05, ridge: float = 1e-3) -> dict[str, np.ndarray]:
    grades = table["grade"].to_numpy().astype(np.int64)
    found = [features(t) for t in table["text"].to_pylist()]
    sizes = np.array([len(i) for i, _ in found])
    columns, values = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    rows = np.repeat(np.arange(len(found)), sizes)
    starts = np.cumsum(sizes) - sizes
    levels = np.unique(grades)
    # Each threshold is a yes-or-no question, "is the grade above this level?", with shared weights.
    above = (grades[:, None] > levels[None, :-1]).astype(np.float64)
    balance = 1 / np.bincount(np.searchsorted(levels, grades))[np.searchsorted(levels, grades)] / len(levels)
    n = WORDS + SHAPES + 2
    state = np.zeros(n + len(levels) - 1)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        line = np.add.reduceat(values * state[columns], starts)
        wrong = (_sigmoid(line[:, None] - state[None, n:]) - above) * balance[:, None]
        slope = np.concatenate([np.bincount(columns, values * wrong.sum(1)[rows], minlength=n) + ridge * state[:n], -wrong.sum(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        state[n:] = np.maximum.accumulate(state[n:])
    return {"weights": state[:n].astype(np.float32), "thresholds": state[n:], "levels": levels}


def _predict(model: dict, select: int):
    def run(batches):
        for batch in batches:
            line = np.array([np.dot(model["weights"][i], v) for i, v in map(features, batch.column("text").to_pylist())])
            reach = _sigmoid(line[:, None] - model["thresholds"][None, :])
            levels = model["levels"].astype(np.float64)
            expected = levels[0] + reach @ np.diff(levels)
            tail = np.ones(len(line)) if select <= levels[0] else reach[:, min(np.searchsorted(levels, select), len(levels) - 1) - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(expected), pa.array(tail)], [*batch.schema.names[:-1], "expected_grade", "tail_probability"])

    return run


def grade(documents: DataFrame, ratings: DataFrame, select: int, per_grade: int = PER_GRADE) -> DataFrame:
    """doc_id, expected_grade and tail_probability (of ``select`` or more) of every row of ``documents``.

    The model learns from about ``per_grade`` texts of each grade of ``ratings`` (text, grade int).
    Every text counts whole; a null one is empty.  Repeated rows each get their row; other columns
    are ignored.  Without at least two grades to learn from, both results are null.
    """
    ship_package(documents.sparkSession)
    model = fit(sample(ratings.select("text", "grade"), "grade", per_grade, "text"), _train)
    if not model or len(model["levels"]) < 2:
        return documents.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("tail_probability"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_predict(model, select), f"doc_id {id_type}, expected_grade double, tail_probability double")
