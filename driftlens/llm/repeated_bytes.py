"""Removal of long byte strings that a corpus holds more than once, by suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftlens.llm.hashing import BYTE_CODES, grams
from driftlens.llm.repeats import Units, covered, repeated_windows

LENGTH = 400


def heads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts as they do."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(data)]
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes in order of at least their first ``depth`` bytes.

    Larsson and Sadakane's refinement: suffixes are ranked by a prefix, and each round orders only
    the groups that still tie by the rank of what follows that prefix, which doubles it.
    """
    n = len(data)
    first = heads(data)
    order = np.argsort(first)
    fresh = np.concatenate([[True], first[order[1:]] != first[order[:-1]]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    place = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    known, tied = 8, place[~(fresh & np.append(fresh[1:], True))]
    while known < depth and len(tied):
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + known, n)] + 1
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[tied] = at
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per position, the bytes it shares with the suffix before it in ``order``.

    Kasai's rule: where the next position's neighbour is the neighbour's next position, the shared
    part is one byte shorter.  Only positions that start such a chain are compared byte by byte.
    """
    n = len(data)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    bytes_ = np.append(data.astype(np.int16), -1)
    same = bytes_[:-1] == bytes_[before]
    starts = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1] + 1) | ~same[:-1]]))
    first = np.append(heads(data), np.uint64(0))
    shared = np.zeros(len(starts), np.int64)
    going, left, right = np.arange(len(starts)), starts, before[starts]
    while len(going):
        differ = first[left] ^ first[right]
        equal = sum((differ < np.uint64(1 << (8 * k))).astype(np.int64) for k in range(8))
        equal = np.minimum(equal, n - np.maximum(left, right))
        shared[going] += equal
        on = equal == 8
        going, left, right = going[on], np.minimum(left[on] + 8, n), np.minimum(right[on] + 8, n)
    chain = np.repeat(np.arange(len(starts)), np.diff(starts, append=n))
    return shared[chain] - (np.arange(n) - starts[chain])


def search(pieces: list[bytes], spans: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes of the pieces: does it start again, and its fingerprint."""
    # Bytes that UTF-8 never uses stand between pieces, so no window reaches across.
    data = np.frombuffer(b"\xff".join(pieces), np.uint8)
    order = suffix_array(data, length)
    shared = common_prefixes(data, order)
    long = shared >= length
    after = order[np.flatnonzero(long[order]) - 1]
    long[after] = True
    sizes = np.array([len(p) for p in pieces]) + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
    return long[starts], grams(BYTE_CODES[data], length)[starts]


def _cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


BYTES = Units(LENGTH, 32, lambda data: BYTE_CODES[data], _cut, search)


def _remove(batches):
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            gone = covered(len(data), spans.values, LENGTH)
            kept.append(data[~gone].tobytes())
            counts.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3)), pa.array(kept, pa.binary())
        ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Each text of ``documents`` (doc_id, text) without the 400-byte strings that occur again.

    A byte goes if a 400-byte string over it also starts anywhere else in any text, its own
    included; strings are judged on the texts as given.  Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept_bytes (binary, as a cut may fall inside a character).  A null
    text is empty; a repeated row is a second occurrence of its text; other columns are ignored.
    """
    found = repeated_windows(documents, BYTES, "repeated-bytes")
    return found.select("doc_id", "data", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )
