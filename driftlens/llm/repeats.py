"""Windows of a text that also start somewhere else in a corpus: the distributed part.

A window is ``length`` consecutive units (bytes or words) of one document.  The gram with the least
hash inside a window is its anchor, so equal windows have equal anchors; neighbouring windows with
one anchor form a segment.  Segments whose anchor occurs once are settled.  Segments with equal
content repeat as a whole.  What is left, different segments around a shared anchor, is gathered by
anchor and searched exactly by the caller's method, in shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.hashing import grams, mix, range_hashes, sliding_min
from driftlens.llm.storage import partitions, stored
from driftlens.session import ship_package

# Texts are cut into overlapping pieces of this many units, which bounds memory and position bits.
PIECE = 1 << 22
POSITION = np.uint64((1 << 24) - 1)
# Segments around one anchor that one shard holds at most, and bytes searched at a time.
SHARD = 2_000
CHUNK = 1_000_000


@dataclass(frozen=True)
class Units:
    """How a text divides into units.

    ``codes(data)`` gives one hash per unit, ``cut(data, starts, ends)`` the bytes of unit ranges,
    and ``search(pieces, spans)`` tells for every window of the pieces, in order, whether it occurs
    again among them, with a fingerprint of each.
    """

    length: int
    gram: int
    codes: Callable
    cut: Callable
    search: Callable


def segments(codes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Per segment: first window start, number of windows, anchor hash, content hash."""
    found = []
    for base in range(0, max(0, len(codes) - length + 1), PIECE):
        part = codes[base : base + PIECE + length - 1]
        hashes = grams(part, gram)
        at = sliding_min((hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & POSITION
        first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        span = np.diff(first, append=len(at))
        found.append((first + base, span, hashes[at[first].astype(np.int64)], range_hashes(part, first, first + span + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.uint64) for _ in range(4))


def _segments(units: Units, anchors_only: bool):
    def run(batches):
        for batch in batches:
            ids, hashes = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            found = [segments(units.codes(np.frombuffer(x.as_buffer() or b"", np.uint8)), units.length, units.gram) for x in batch.column(2)]
            counts = [len(x[0]) for x in found]
            first, span, anchor, content = (np.concatenate([x[i] for x in found]) for i in range(4))
            anchor = pa.array(anchor.view(np.int64))
            if anchors_only:
                yield pa.RecordBatch.from_arrays([anchor], ["anchor"])
            else:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, counts)), pa.array(np.repeat(hashes, counts)), anchor, pa.array(content.astype(np.uint64).view(np.int64)),
                    pa.array(first.astype(np.int32)), pa.array(span.astype(np.int32)),
                ], ["row_id", "text_hash", "anchor", "content", "start", "span"])

    return run


def _pieces(units: Units):
    def run(batches):
        for batch in batches:
            for data, wanted in zip(batch.column(0), batch.column(1)):
                rows = pa.RecordBatch.from_struct_array(wanted.values)
                start, span = (rows.column(i).to_numpy().astype(np.int64) for i in (5, 6))
                cut = units.cut(data.as_py(), start, start + span + units.length - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cut, pa.binary())], [*rows.schema.names, "piece"])

    return run


_NAMES = ["row_id", "text_hash", "start", "span", "anchor", "slice", "run"]
PIECES = "anchor long, shard int, shards int, row_id long, text_hash long, start int, span int, single boolean"
WINDOWS = "row_id long, text_hash long, start int, span int, anchor long, slice int, run binary"
# One window that a shard passes on; a run is a sorted array of them.
WINDOW = np.dtype([("print", np.uint64), ("row_id", np.int64), ("text_hash", np.int64), ("start", np.int32)])


def _search(units: Units):
    """Exact search among the pieces of each shard; several small shards are searched together."""
    def solve(rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows).combine_chunks()
        row_id, text_hash, anchor = (table[c].to_numpy() for c in ("row_id", "text_hash", "anchor"))
        start, span, shards = (table[c].to_numpy().astype(np.int64) for c in ("start", "span", "shards"))
        again, prints = units.search(table["piece"].to_pylist(), span)
        owner = np.repeat(np.arange(len(span)), span)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(span) - span, span) + start[owner]
        # Windows of single segments that occur again, joined to runs.
        hit = np.flatnonzero(again & table["single"].to_numpy(zero_copy_only=False)[owner])
        first = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
        size = np.diff(first, append=len(hit))
        hit = hit[first]
        own = owner[hit]
        yield pa.RecordBatch.from_arrays([
            pa.array(row_id[own]), pa.array(text_hash[own]), pa.array(at[hit].astype(np.int32)), pa.array(size.astype(np.int32)),
            *(pa.nulls(len(own), t) for t in (pa.int64(), pa.int32(), pa.binary())),
        ], _NAMES)
        # A shard of a divided anchor passes one window of each content on to the other shards, as
        # sorted runs over slices of the fingerprints.
        for one in np.unique(anchor[shards > 1]):
            shared = np.flatnonzero((anchor == one)[owner])
            shared = shared[np.unique(prints[shared], return_index=True)[1]]
            own, slices = owner[shared], int(shards[anchor == one][0])
            runs = np.rec.fromarrays([prints[shared], row_id[own], text_hash[own], at[shared].astype(np.int32)], dtype=WINDOW)
            part = (prints[shared] % np.uint64(slices)).astype(np.int32)
            used = np.unique(part)
            yield pa.RecordBatch.from_arrays([
                *(pa.nulls(len(used), t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())),
                pa.array(np.full(len(used), one)), pa.array(used), pa.array([runs[part == i].tobytes() for i in used], pa.binary()),
            ], _NAMES)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            anchor, shard = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])) + 1
            done = 0
            if held and (held[-1]["anchor"][-1].as_py(), held[-1]["shard"][-1].as_py()) != (anchor[0], shard[0]):
                cuts = np.concatenate([[0], cuts])
            ends = np.cumsum([len(x.as_buffer()) for x in batch.column("piece")])
            for cut in cuts:
                if size + (ends[cut - 1] if cut else 0) - (ends[done - 1] if done else 0) >= CHUNK:
                    yield from solve([*held, batch.slice(done, cut - done)])
                    held, size, done = [], 0, cut
            held.append(batch.slice(done))
            size += ends[-1] - (ends[done - 1] if done else 0)
        if held:
            yield from solve(held)

    return run


def merge_shards(batches):
    """Windows that occur in more than one shard: those of each run are looked up in all runs of their slice."""
    def solve(runs: list[bytes]) -> pa.RecordBatch:
        windows = np.concatenate([np.frombuffer(r, WINDOW) for r in runs])
        ordered = np.sort(windows["print"])
        again = np.searchsorted(ordered, windows["print"], "right") - np.searchsorted(ordered, windows["print"], "left") > 1
        found = windows[again]
        return pa.RecordBatch.from_arrays([
            *(pa.array(np.ascontiguousarray(found[c])) for c in ("row_id", "text_hash", "start")), pa.array(np.ones(len(found), np.int32))
        ], _NAMES[:4])

    key, runs = None, []
    for batch in batches:
        for anchor, part, run in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (anchor, part) != key:
                if len(runs) > 1:
                    yield solve(runs)
                key, runs = (anchor, part), []
            runs.append(run)
    if len(runs) > 1:
        yield solve(runs)


def texts(documents: DataFrame) -> DataFrame:
    """The operator's view of ``documents``: row_id, text_hash and the text's bytes (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.xxhash64("doc_id", text).alias("row_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("data"), "doc_id")


def repeated_windows(documents: DataFrame, units: Units, job: str) -> DataFrame:
    """``texts(documents)`` with ``spans``: arrays (start, span) of window starts that occur again."""
    ship_package(documents.sparkSession)
    rows = texts(documents)
    source = rows.select("row_id", "text_hash", "data")
    # Stored first, so that the join below can split an anchor that very many documents share.
    shared = stored(source.mapInArrow(_segments(units, True), "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), job)
    known = stored(source.mapInArrow(
        _segments(units, False), "row_id long, text_hash long, anchor long, content long, start int, span int"
    ).join(shared.select("anchor"), "anchor"), job)

    contents = stored(known.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row_id", "text_hash", "start", "span")).alias("at")
    ), job)
    whole = known.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("row_id", "text_hash", "start", "span")

    around = contents.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"), F.count("*").alias("c")).where("c > 1")
    wanted = contents.join(around, "anchor").select("at.row_id", "at.text_hash", F.struct(
        "anchor", F.pmod("content", "shards").cast("int").alias("shard"), "shards", "at.*", (F.col("n") == 1).alias("single")
    ).alias("piece")).groupBy("row_id", "text_hash").agg(F.collect_list("piece").alias("pieces"))
    pieces = source.join(wanted.hint("shuffle_hash"), ["row_id", "text_hash"]).select("data", "pieces").mapInArrow(_pieces(units), f"{PIECES}, piece binary")
    found = stored(
        pieces.repartition(partitions(documents), "anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(_search(units), WINDOWS), job
    )
    runs = found.where("run is not null").select("anchor", "slice", "run").repartition(partitions(documents), "anchor", "slice")
    merged = runs.sortWithinPartitions("anchor", "slice").mapInArrow(merge_shards, "row_id long, text_hash long, start int, span int")
    every = whole.unionByName(found.where("run is null").select("row_id", "text_hash", "start", "span")).unionByName(merged)
    spans = every.groupBy("row_id", "text_hash").agg(F.collect_set(F.struct("start", "span")).alias("spans"))
    return rows.join(spans.hint("shuffle_hash"), ["row_id", "text_hash"], "left")


def covered(n: int, spans, length: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that starts in one of ``spans``."""
    steps = np.zeros(n + 1, np.int64)
    if spans is not None and len(spans):
        start, span = (spans.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        np.add.at(steps, start, 1)
        np.add.at(steps, start + span + length - 1, -1)
    return np.cumsum(steps[:-1]) > 0
