"""Removal of word sequences that a corpus holds more than once, by fixed-block anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftlens.llm.hashing import grams, mix, word_bounds, word_hashes
from driftlens.llm.repeats import Units, covered, repeated_windows

LENGTH = 35


def search(pieces: list[bytes], spans: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words of the pieces: does it occur again, and its fingerprint.

    Blocks of half a window that do not overlap are indexed; each window holds one whole.  Every
    rolling block is looked up, and only windows over a block found again are extended and compared
    over their full length.
    """
    half = (length + 1) // 2
    codes = [word_hashes(np.frombuffer(p, np.uint8)) for p in pieces]
    sizes = np.array([len(c) for c in codes])
    starts = np.cumsum(sizes) - sizes
    blocks = grams(np.concatenate(codes), half)
    offset = np.arange(len(blocks)) - np.repeat(starts, sizes)[: len(blocks)]
    inside = offset + half <= np.repeat(sizes, sizes)[: len(blocks)]
    index, counts = np.unique(blocks[inside & (offset % half == 0)], return_counts=True)
    # Blocks that cross into the next piece are no content of their own and never count.
    at = np.minimum(np.searchsorted(index, blocks), len(index) - 1)
    found = inside & (index[at] == blocks)
    total = np.bincount(at[found], minlength=len(index))
    hits = np.concatenate([[0], np.cumsum(found & (total[at] > 1))])
    window = np.repeat(starts - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
    prints = mix(blocks[window] + mix(blocks[window + length - half]))
    maybe = np.flatnonzero(hits[window + length - half + 1] > hits[window])
    _, back, times = np.unique(prints[maybe], return_inverse=True, return_counts=True)
    again = np.zeros(len(window), bool)
    again[maybe] = times[back] > 1
    return again, prints


def _cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    first, last = word_bounds(np.frombuffer(data, np.uint8))
    return [data[a:b] for a, b in zip(first[starts].tolist(), last[ends - 1].tolist())]


WORDS = Units(LENGTH, 4, word_hashes, _cut, search)


def _remove(batches):
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = [w for w in text.as_py().translate(_SPACES).split(b" ") if w]
            gone = covered(len(words), spans.values, LENGTH)
            kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g))
            counts.append((len(words), int(gone.sum())))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(2)), pa.array(kept, pa.binary()).cast(pa.string())
        ], ["doc_id", "n_words", "n_removed", "kept_text"])


_SPACES = bytes(32 if 9 <= i <= 13 else i for i in range(256))


def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """Each text of ``documents`` (doc_id, text) without the runs of 35 words that occur again.

    A word goes if a window of 35 consecutive words over it also starts anywhere else in any text,
    its own included; windows are judged on the texts as given.  Returns doc_id, n_words, n_removed
    and kept_text (words joined by one space).  A null text has no words; a repeated row is a second
    occurrence of its text; other columns are ignored.
    """
    found = repeated_windows(documents, WORDS, "repeated-words")
    return found.select("doc_id", "data", "spans").mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")
