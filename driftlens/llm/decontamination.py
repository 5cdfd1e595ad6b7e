"""Benchmark items inside documents, found by q-gram filtering and checked by banded alignment.

By the q-gram lemma an item of m characters that occurs with at most e edits shares at least
m + 1 - q - q*e of its q-grams with the place, all on neighbouring diagonals.  Overlapping bands of
diagonals are counted, and only bands that reach the bound are aligned.  Shorter items take a smaller
q, so that the bound holds for every item that may have edits at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.hashing import as_bytes, ascii_lower, grams
from driftlens.llm.storage import free_name
from driftlens.session import ship_package

Q = 10
EDIT_PERCENT = 8
# Longer runs of one character, such as rules drawn with dashes, count as this long.
LONGEST_RUN = 10
# Benchmark text that is indexed, sent to the executors and searched at a time.
BLOCK_BYTES = 1 << 20
# Shared q-grams that are counted at a time; periodic texts have very many.
HITS = 1 << 21

_IDENTITY = np.arange(256, dtype=np.uint64) + np.uint64(1)
_PLACE = 1 << 32
# Letters and digits beside a match: ASCII, or two bytes long (Latin, Greek, Cyrillic, Hebrew, Arabic).
_NO_WORD_BEFORE = rb"(?<![0-9a-z])(?<![\xc3-\xdf][\x80-\xbf])"
_NO_WORD_AFTER = rb"(?![0-9a-z\xc3-\xdf])"


def normalised(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with white space narrowed to single blanks and long runs of a character
    shortened, and where each byte came from."""
    data = ascii_lower(as_bytes(text))
    data = np.where((data >= 9) & (data <= 13), np.uint8(32), data)
    place = np.arange(len(data))
    run = place - np.maximum.accumulate(np.where(np.diff(data, prepend=0) != 0, place, 0))
    at = np.flatnonzero(run < np.where(data == 32, 1, LONGEST_RUN))
    return data[at], at


def whole_words(text: bytes) -> re.Pattern:
    """``text`` where it does not continue a word; a side that is no letter or digit may touch anything."""
    before = _NO_WORD_BEFORE if re.match(rb"[0-9a-z\xc3-\xdf]", text) else b""
    after = _NO_WORD_AFTER if re.search(rb"(?:[0-9a-z]|[\xc3-\xdf][\x80-\xbf])\Z", text) else b""
    return re.compile(before + re.escape(text) + after)


class Grams:
    """Where the q-grams of some items stand."""

    def __init__(self, q: int, items: list[int], texts: list[np.ndarray], edits: np.ndarray):
        self.q, self.edits = q, edits
        self.least = np.array([len(t) for t in texts]) + 1 - q - q * edits
        hashes = [grams(_IDENTITY[texts[i]], q) for i in items]
        counts = [len(h) for h in hashes]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(items, counts)[order]
        self.place = np.concatenate([np.arange(c) for c in counts])[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.grams >> np.uint64(44)).astype(np.int64)] = True

    def bands(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, lowest diagonal, highest diagonal) of every stretch of bands that reach the item's bound."""
        hashes = grams(_IDENTITY[data], self.q)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        real = self.grams[slot] == hashes[at]
        at, slot = at[real], slot[real]
        if not len(at):
            return
        total = np.cumsum(self.count[slot])
        cuts = np.searchsorted(total, np.arange(HITS, total[-1], HITS))
        parts = [self._hits(a, s) for a, s in zip(np.split(at, cuts), np.split(slot, cuts)) if len(a)]
        keys, hits = parts[0]
        if len(parts) > 1:
            keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            hits = np.bincount(where, np.concatenate([h for _, h in parts]))
        keys = keys[hits >= self.least[keys // _PLACE]]
        # Neighbouring bands are aligned together.
        for group in np.split(keys, np.flatnonzero(np.diff(keys) > 2) + 1) if len(keys) else ():
            item, step = int(group[0] // _PLACE), 2 * int(self.edits[group[0] // _PLACE]) + 1
            low, high = int(group[0] % _PLACE), int(group[-1] % _PLACE)
            yield item, low * step - (1 << 20), (high + 2) * step - 1 - (1 << 20)

    def _hits(self, at: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared q-grams per item and band, both in one number."""
        times = self.count[slot]
        each = np.repeat(self.first[slot] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item = self.item[each]
        diagonal = np.repeat(at, times) - self.place[each] + (1 << 20)
        # A match spans 2e + 1 diagonals; bands twice as wide that half overlap hold every such span.
        band = diagonal // (2 * self.edits[item] + 1)
        return np.unique(np.concatenate([item * _PLACE + band, item * _PLACE + np.maximum(band - 1, 0)]), return_counts=True)


class Index:
    """A block of items: short ones as patterns, the others by their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(i, normalised(t.strip())[0]) for i, t in items if t and any(c.isalnum() for c in t)]
        self.ids = [i for i, _ in found]
        self.texts = [t for _, t in found]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = sizes * EDIT_PERCENT // 100
        self.short = {i: whole_words(self.texts[i].tobytes()) for i in np.flatnonzero(self.edits == 0).tolist()}
        q = np.where(self.edits > 0, np.minimum(Q, sizes // (1 + self.edits)), 0)
        self.tables = [Grams(n, np.flatnonzero(q == n).tolist(), self.texts, self.edits) for n in np.unique(q).tolist() if n]


def align(item: np.ndarray, data: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and a stretch of ``data`` on diagonals low..high: (edits, start, end).

    A cell holds edits and start in one number, so the least cell is the one with fewest edits and,
    among those, the first start.
    """
    width = high - low + 1
    cost = _PLACE * np.arange(width)
    column = np.arange(low, high + 1)
    far = np.int64(1 << 61)
    now = np.where((column >= 0) & (column <= len(data)), column, far)
    text = np.concatenate([data.astype(np.int16), [-1]])
    for letter in item:
        cell = np.where((column >= 0) & (column < len(data)), text[np.clip(column, 0, len(data))] != letter, 1)
        step = now + _PLACE * cell
        step[:-1] = np.minimum(step[:-1], now[1:] + _PLACE)
        column = column + 1
        step = np.where((column >= 0) & (column <= len(data)), step, far)
        now = np.minimum.accumulate(step - cost) + cost
    best = int(now.argmin())
    return int(now[best] // _PLACE), int(now[best] % _PLACE), int(column[best])


def _matches(index: Index, text: str | None) -> Iterator[tuple[int, int, int, int]]:
    """(item id, start, end, edits) in code points, the best place of each item that occurs."""
    data, source = normalised(text)
    whole, best = data.tobytes(), {}
    for i, pattern in index.short.items():
        if found := pattern.search(whole):
            best[i] = (0, *found.span())
    for i, low, high in (band for table in index.tables for band in table.bands(data)):
        if i in best and best[i][0] == 0:
            continue
        item = index.texts[i]
        at = whole.find(item.tobytes(), max(0, low), max(0, high) + len(item))
        found = (0, at, at + len(item)) if at >= 0 else align(item, data, low, high)
        if found[0] <= index.edits[i] and (i not in best or found < best[i]):
            best[i] = found
    if best:
        points = np.concatenate([[0], np.cumsum((as_bytes(text) & 0xC0) != 0x80)])
        for i, (edits, start, end) in best.items():
            yield index.ids[i], int(points[source[start]]), int(points[source[end - 1] + 1]), edits


def _search(items: list[tuple[int, str]]):
    def run(batches):
        index = Index(items)
        for batch in batches:
            ids = batch.column(0)
            found = [(k, *m) for k, text in enumerate(batch.column(1)) for m in _matches(index, text.as_py())]
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array([f[0] for f in found], pa.int64())), *(pa.array([f[c] for f in found], pa.int64()) for c in range(1, 5))
            ], ["doc_id", "item_id", "start", "end", "edits"])

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item found in a document: (doc_id, item_id, start, end, edits), clean ones absent.

    An item occurs if some stretch of the text equals it up to 8 % of its bytes in edits, ignoring
    ASCII case, the kind of white space and how far runs of a character go beyond ten; the best place
    is given in code points, end exclusive.  Items under 13 bytes, which 8 % leave no edit, must occur
    as whole words.
    ``benchmark`` (item_id, text) is searched in blocks of bounded size.  Items without a letter or
    digit and null texts match nothing; a repeated row repeats its matches; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id long, start long, end long, edits long"
    parts = [documents.select("doc_id", "text").mapInArrow(_search(block), schema) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else documents.sparkSession.createDataFrame([], schema)


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark item; all columns are kept."""
    row = free_name(documents, "row")
    keyed = documents.select("*", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias(row))
    hits = contaminated(keyed.select(F.col(row).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(row)).distinct()
    return keyed.join(hits, row, "left_anti").drop(row)
