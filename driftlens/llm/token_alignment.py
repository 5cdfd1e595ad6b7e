"""How two tokenizers cut the same text: groups of tokens between their common cuts.

A text's tokens end at two rising sequences of byte offsets, one per tokenizer.  Merging them finds
the common ends.  The merge is divided as on a merge path: binary searches on its diagonals say how
many ends of either side the first k steps take, so all pieces hold equally many ends, however
uneven the texts are, and none needs another's result.  The pieces report which ends coincide;
strung together, these reports cut the tokens into groups, also those that reach over a border.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from driftlens.llm.byte_pairs import codec, tokens_of, vocabulary
from driftlens.llm.hashing import MULTIPLIER
from driftlens.session import ship_package

PIECES = "piece_bpe_32k.model"
# Ends of both sides in one piece of the merge, and characters of the texts that are worked on together.
STEPS = 1 << 16
READ = 1 << 20


def diagonal(a: np.ndarray, b: np.ndarray, k: int) -> tuple[int, int]:
    """How many of the first ``k`` merged values come from ``a`` and from ``b``; of equal ones, that of ``a`` is first."""
    low, high = max(0, k - len(b)), min(k, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[k - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low, k - low


def _common(a: np.ndarray, b: np.ndarray, start: tuple[int, int], end: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    # The border may part two equal values: the one of ``a`` is then the last before it.
    i, j = max(0, start[0] - 1), start[1]
    own, other = a[i : end[0]], b[j : end[1]]
    if not len(own):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(own, other), len(own) - 1)
    hit = np.flatnonzero(own[at] == other)
    return i + at[hit], j + hit


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising sequences where they hold the same value."""
    total = len(a) + len(b)
    cuts = [diagonal(a, b, k) for k in [*range(0, total, STEPS), total]]
    pieces = [_common(a, b, start, end) for start, end in zip(cuts, cuts[1:])]
    return tuple(np.concatenate([np.zeros(0, int), *side]) for side in zip(*pieces)) if pieces else _common(a, b, (0, 0), (0, 0))


class Tokenizers:
    """Both vocabularies, the byte length of their tokens and the pairs of ids that can end together.

    Of two tokens that end together, one is the end of the other; so the vocabularies alone bound the
    number of pairs.  ``pairs`` holds them as one number each, in rising order.
    """

    def __init__(self, definition: str, unknown: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = codec(definition, unknown)
        self.b = SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_size, self.b_size = (np.array([len(x) for x in side]) for side in (self.a.bytes, self.b_bytes))
        found = set()
        for one, other, order in ((self.a.bytes, self.b_bytes, 1), (self.b_bytes, self.a.bytes, -1)):
            ids: dict[bytes, list[int]] = {}
            for i, token in enumerate(other):
                ids.setdefault(token, []).append(i)
            found |= {(i, j)[::order] for i, token in enumerate(one) for at in range(len(token)) for j in ids.get(token[at:], ())}
        self.pairs = np.sort(np.array([a * len(self.b) + b for a, b in found]))
        self._slots = np.zeros(1 << 22, np.int32)
        self._slots[self._slot(self.pairs)] = np.arange(len(self.pairs))

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(MULTIPLIER)) >> np.uint64(42)

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where linked ids stand in ``pairs``: looked up by hash, and searched for where hashes collide."""
        wanted = a * len(self.b) + b
        found = self._slots[self._slot(wanted)]
        missed = np.flatnonzero(self.pairs[found] != wanted)
        found[missed] = np.searchsorted(self.pairs, wanted[missed])
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text, a space before it; none if a side does not keep its bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            if text and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                yield np.fromiter(chain.from_iterable(tokens_of(self.a, " " + text, special=False)), int), np.array(b)
            else:
                yield np.zeros(0, int), np.zeros(0, int)


@lru_cache(1)
def tokenizers(*tables) -> Tokenizers:
    return Tokenizers(*tables)


def _tables(vocabulary_path: str | None, model_path: str | None) -> tuple[str, str, bytes]:
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return *vocabulary(vocabulary_path), file.read()


@lru_cache(1)
def _signs(n: int) -> list[str]:
    """Every id as text, followed by each of the signs that part tokens, sides and groups."""
    return [f"{i}{sign}" for i in range(n) for sign in ",|;"]


def _aligned(known: Tokenizers, texts: list[str]) -> Iterator[tuple]:
    """n_a, n_b, groups and links of each text.  The texts are laid end to end, so one merge serves them all."""
    sides = list(known.encode(texts))
    counts = np.array([[len(a), len(b)] for a, b in sides])
    a, b = (np.concatenate(side) for side in zip(*sides))
    last_a, last_b = common_ends(np.cumsum(known.a_size[a]), np.cumsum(known.b_size[b]))
    links = known.places(a[last_a], b[last_b])
    # Write the tokens group by group, those of A before those of B.
    written = np.zeros(len(a) + len(b), int)
    for ids, last, sign, before in ((a, last_a, 1, np.append(0, last_b + 1)), (b, last_b, 2, np.append(last_a + 1, len(a)))):
        ends = np.zeros(len(ids), int)
        ends[last] = 1
        written[np.arange(len(ids)) + before[np.cumsum(ends) - ends]] = 3 * ids + sign * ends
    signs = _signs(max(len(known.a.bytes), len(known.b)))
    ends = np.cumsum(counts, axis=0)
    borders = np.searchsorted(last_a, ends[:, 0])
    at = first = 0
    for (n_a, n_b), end, border in zip(counts.tolist(), ends.sum(axis=1).tolist(), borders.tolist()):
        yield n_a, n_b, "".join(map(signs.__getitem__, written[at:end].tolist()))[:-1], links[first:border]
        at, first = end, border


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in portions of about READ characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= READ:
            yield held
            held, size = [], 0
    if held:
        yield held


def align(documents: DataFrame, vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, groups and links for every row of ``documents`` (doc_id, text).

    Tokenizer A is a byte-level BPE file, B a sentencepiece model; by default those in the folder
    TOKENIZER_DIR.  Both read the text with a space before it, special tokens as plain text.  n_a and
    n_b count their tokens.  ``groups`` lists the ids between common ends: ``a1,a2|b1;a3|b2,b3``.
    ``links`` (array of int) has for each group the pair of tokens that end it, as its place in the
    list of possible pairs.  A text that is null or empty, or whose bytes a tokenizer changes, has no
    tokens.  Repeated rows each get their row; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    tables = _tables(vocabulary_path, model_path)

    def run(batches):
        known = tokenizers(*tables)
        for batch in batches:
            at = 0
            for texts in _slices([t or "" for t in batch.column("text").to_pylist()]):
                n_a, n_b, groups, links = zip(*_aligned(known, texts))
                flat = pa.array(np.concatenate(links).astype(np.int32))
                starts = pa.array(np.cumsum([0, *map(len, links)], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at : at + len(texts)], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups), pa.ListArray.from_arrays(starts, flat)],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )
                at += len(texts)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_a long, n_b long, groups string, links array<int>")


def weigh_links(aligned: DataFrame, vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """``aligned`` with n_best and count_sum: how well each text's links agree with all others.

    A pair's count is the number of links of the whole table that have it.  count_sum adds the counts
    of a row's links; n_best counts the links whose pair is the most frequent of its B id.  The table
    is read twice, so store it first.  Its counts fit one array: the vocabularies bound their number.
    """
    tables = _tables(vocabulary_path, model_path)
    known = tokenizers(*tables)
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toPandas()
    counts, best = np.zeros(len(known.pairs), np.int64), np.zeros(len(known.b), np.int64)
    counts[found["link"]] = found["n"]
    np.maximum.at(best, known.pairs % len(known.b), counts)
    is_best = counts == best[known.pairs % len(known.b)]
    place = aligned.columns.index("links")

    def run(batches):
        for batch in batches:
            links = batch.column(place)
            flat, ends = links.flatten().to_numpy(), np.cumsum(np.append(0, links.value_lengths().fill_null(0).to_numpy()))
            sums = [np.append(0, np.cumsum(values[flat]))[ends] for values in (is_best, counts)]
            added = [pa.array(np.diff(s), pa.int64()) for s in sums]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "n_best", "count_sum"])

    return aligned.mapInArrow(run, StructType([*aligned.schema, StructField("n_best", LongType()), StructField("count_sum", LongType())]))
