"""Line diffs against a table of edit distances, applied as a patch, and on long renumbered pages."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftlens.operators.diff import kept_lines, unified_diff

LINES = st.lists(st.sampled_from(["", "a", "b", "c", " d"]), max_size=12)


def _most_kept(old, new):
    row = [0] * (len(new) + 1)
    for x in old:
        above = row
        row = [0]
        for j, y in enumerate(new):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(LINES, LINES)
def test_edits_are_shortest(old, new):
    kept = kept_lines(old, new)
    assert len(kept) == _most_kept(old, new)
    assert all(old[i] == new[j] for i, j in kept)
    assert all(i < k and j < l for (i, j), (k, l) in zip(kept, kept[1:]))


@settings(max_examples=500, deadline=None)
@given(st.lists(LINES, max_size=4), LINES)
def test_patching_the_old_text_gives_the_new_one(parts, edit):
    same = [f"line {i}" for i in range(9)]
    old = [line for part in parts for line in [*part, *same]]
    new = [line for part in parts for line in [*(edit if part != edit else []), *same]]
    diff = unified_diff("\n".join([*old, "end"]), "\n".join([*new, "end"]), "x@1", "x@2")
    out, at = [], 0
    old.append("end")
    for line in diff[2:]:
        if hunk := re.fullmatch(r"@@ -(\d+)(?:,(\d+))? \+(\d+)(?:,(\d+))? @@\n", line):
            start = int(hunk[1]) - (hunk[2] != "0")
            out += old[at:start]
            at = start
            assert len(out) == int(hunk[3]) - (hunk[4] != "0")
        elif line[0] == "+":
            out.append(line[1:])
        else:
            assert old[at] == line[1:]
            out += [line[1:]] if line[0] == " " else []
            at += 1
    assert out + old[at:] == [*new, "end"]
    assert (diff == []) == (old == [*new, "end"])


def test_hunks_and_headers():
    old = [f"line {i}" for i in range(1, 21)]
    new = [*old[:4], "new", *old[4:12], *old[13:]]
    assert unified_diff("\n".join(old), "\n".join(new), "p@1", "p@2") == [
        "--- p@1\n", "+++ p@2\n",
        "@@ -2,6 +2,7 @@\n", " line 2", " line 3", " line 4", "+new", " line 5", " line 6", " line 7",
        "@@ -10,7 +11,6 @@\n", " line 10", " line 11", " line 12", "-line 13", " line 14", " line 15", " line 16",
    ]
    assert unified_diff("", "a", "x", "y") == ["--- x\n", "+++ y\n", "@@ -0,0 +1 @@\n", "+a"]
    assert unified_diff(None, "a", "x", "y") == unified_diff("a", "a", "x", "y") == []


@pytest.mark.parametrize("line", ["[P_{0}] paragraph {0}", "[P_{0}] one of a few {1}", "{1}"])
def test_long_renumbered_pages_take_seconds(line):
    old, new = ("\n\n".join(line.format(i + shift, (i * i) % 97) for i in range(5000)) for shift in (0, 7))
    start = time.monotonic()
    unified_diff(old, new + "\n\nmore", "x", "y")
    assert time.monotonic() - start < 10
