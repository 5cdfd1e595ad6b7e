"""Unified line diffs and 3-gram distances of version pairs.

Aligning two texts line by line has no Spark expression equivalent, and 3-grams are compared fastest
as numbers; both run in Arrow-batched pandas UDFs.  Everything downstream (line counts, snippets) is
built-in array functions.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from driftlens.functions.text import folded, py_strip
from driftlens.session import ship_package

CONTEXT_LINES = 3
SNIPPET_ENTRIES = 300
SNIPPET_MIN_CHANGE = 5


def _common_lengths(rows: list[str], columns: list[str]) -> np.ndarray:
    """How many lines ``rows`` and the first 0, 1, 2, ... lines of ``columns`` have in common, in order.

    A whole row of the usual table of lengths is one number: bit j is 0 where column j adds one.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(columns):
        places[line] = places.get(line, 0) | 1 << j
    bits = every = (1 << len(columns)) - 1
    for line in rows:
        if fits := bits & places.get(line, 0):
            bits = ((bits + fits) | (bits - fits)) & every
    held = np.frombuffer(bits.to_bytes(len(columns) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(held, count=len(columns), bitorder="little").astype(int)))


def kept_lines(old: list[str], new: list[str], i: int = 0, j: int = 0) -> list[tuple[int, int]]:
    """Places (counted from ``i`` and ``j``) of the lines that a shortest edit of ``old`` to ``new`` keeps.

    Equal starts and ends are set aside.  Then the old lines are halved, and the new ones cut where
    both halves together keep most; so memory grows with the number of lines, not with its square.
    """
    start, end, shorter = 0, 0, min(len(old), len(new))
    while start < shorter and old[start] == new[start]:
        start += 1
    while end < shorter - start and old[-1 - end] == new[-1 - end]:
        end += 1
    left, right = old[start : len(old) - end], new[start : len(new) - end]
    middle = []
    if len(left) == 1:
        middle = [(i + start, j + start + right.index(left[0]))] if left[0] in right else []
    elif left and right:
        half = len(left) // 2
        before, after = _common_lengths(left[:half], right), _common_lengths(left[:half - 1 : -1], right[::-1])[::-1]
        cut = int(np.argmax(before + after))
        middle = kept_lines(left[:half], right[:cut], i + start, j + start)
        middle += kept_lines(left[half:], right[cut:], i + start + half, j + start + cut)
    tail = [(i + len(old) - k, j + len(new) - k) for k in range(end, 0, -1)]
    return [(i + k, j + k) for k in range(start)] + middle + tail


def _lines_named(before: int, count: int) -> str:
    """A hunk's lines on one side: the first and their number; without any, the line before them."""
    first = before + (count > 0)
    return f"{first}" if count == 1 else f"{first},{count}"


def unified_diff(a: str | None, b: str | None, from_label: str, to_label: str) -> list[str]:
    """Unified diff of two texts; empty if they are equal or one is null."""
    if a is None or b is None or a == b:
        return []
    old, new = a.splitlines(), b.splitlines()
    script, i, j = [], 0, 0
    for next_i, next_j in [*kept_lines(old, new), (len(old), len(new))]:
        script += ["-" + line for line in old[i:next_i]] + ["+" + line for line in new[j:next_j]]
        script += [" " + line for line in old[next_i : next_i + 1]]
        i, j = next_i + 1, next_j + 1
    changes = [k for k, line in enumerate(script) if line[0] != " "]
    in_old, in_new = ([0, *accumulate(line[0] != sign for line in script)] for sign in "+-")
    out = [f"--- {from_label}\n", f"+++ {to_label}\n"] if changes else []
    first = 0
    for k, change in enumerate(changes):
        # Changes further apart than their context lines reach stand in hunks of their own.
        if k + 1 == len(changes) or changes[k + 1] - change > 2 * CONTEXT_LINES + 1:
            top, end = max(0, changes[first] - CONTEXT_LINES), min(len(script), change + CONTEXT_LINES + 1)
            sides = (_lines_named(lines[top], lines[end] - lines[top]) for lines in (in_old, in_new))
            out += ["@@ -{} +{} @@\n".format(*sides), *script[top:end]]
            first = k + 1
    return out


def _shingles(folded: str) -> np.ndarray:
    """Distinct 3-grams of a text, each as one number of three 21-bit code points."""
    points = np.frombuffer(folded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return np.unique(points[:-2] << 42 | points[1:-1] << 21 | points[2:])


def shingle_distance(a: str | None, b: str | None) -> float | None:
    """Jaccard distance of the 3-gram sets of two folded texts; 0 if both sets are empty."""
    if a is None or b is None:
        return None
    if a == b:
        return 0.0
    one, other = _shingles(a), _shingles(b)
    shared = len(np.intersect1d(one, other, assume_unique=True))
    union = len(one) + len(other) - shared
    return 1.0 - shared / union if union else 0.0


@F.pandas_udf(DoubleType())
def _shingle_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([shingle_distance(*row) for row in zip(a, b)], dtype=object)


def text_distance(a: Column, b: Column) -> Column:
    """``jaccard_distance`` of the two texts' ``shingle_set``, without building the sets as rows of strings."""
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _shingle_distance(folded(a), folded(b))


@F.pandas_udf(ArrayType(StringType()))
def _unified_diff(a: pd.Series, b: pd.Series, fa: pd.Series, fb: pd.Series) -> pd.Series:
    return pd.Series([unified_diff(*row) for row in zip(a, b, fa, fb)], dtype=object)


def line_diff(a: Column, b: Column, from_label: Column, to_label: Column) -> Column:
    """Unified diff lines of two texts with 3 context lines; empty for equal texts.

    Header lines keep their trailing newline, as those of hunks do.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _unified_diff(a, b, from_label, to_label)


def signed_line_count(diff: Column) -> Column:
    """Diff lines starting with ``+`` or ``-``, the two file headers included."""
    return F.size(F.filter(diff, lambda l: l.startswith("+") | l.startswith("-")))


def changed_line_count(diff: Column) -> Column:
    """Added and removed lines, excluding lines starting with ``+++`` or ``---``."""
    return F.size(
        F.filter(
            diff,
            lambda l: (l.startswith("+") & ~l.startswith("+++")) | (l.startswith("-") & ~l.startswith("---")),
        )
    )


def diff_snippet(diff: Column) -> Column:
    """Readable part of a diff: headers, hunk markers, context lines, and changed lines whose
    content is longer than 5 characters after stripping; the first 300 entries joined by newlines."""

    def keep(l: Column) -> Column:
        structural = l.startswith("---") | l.startswith("+++") | l.startswith("@@") | l.startswith(" ")
        changed = (l.startswith("+") | l.startswith("-")) & (
            F.length(py_strip(F.substring(l, 2, 1 << 30))) > SNIPPET_MIN_CHANGE
        )
        return structural | changed

    return F.array_join(F.slice(F.filter(diff, keep), 1, SNIPPET_ENTRIES), "\n")
