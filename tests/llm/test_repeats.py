"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import pytest

from driftlens.llm import repeats
from driftlens.llm.repeated_bytes import remove_repeated_bytes
from driftlens.llm.repeated_words import remove_repeated_words


def _expected(units, length):
    """Per text, which units lie in a window that starts twice or more in all texts."""
    windows = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    found = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - length + 1):
            if windows[tuple(u[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        found.append(gone)
    return found


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a passage in many surroundings, copies, periodic text and odd rows."""
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(["élan", "no", "tree", "x", "river", "ünder", "so"]) + str(rng.randrange(50)) for _ in range(n))

    passage = prose(90)
    out = [f"{prose(rng.randrange(40, 90))} {passage}\n{prose(rng.randrange(40, 90))}" for _ in range(14)]
    return [*out, out[0], out[1], "ab " * 400, "x" * 900, None, "", " \n", "one word", prose(300), passage]


@pytest.mark.parametrize("shard", [repeats.SHARD, 3])
def test_removed_bytes(spark, texts, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", shard)
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in remove_repeated_bytes(documents).collect()}
    data = [(t or "").encode() for t in texts]
    for i, gone in enumerate(_expected(data, 400)):
        assert bytes(got[i].kept_bytes) == bytes(b for b, g in zip(data[i], gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data[i]), sum(gone))
        assert got[i].n_spans == sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))


@pytest.mark.parametrize("shard", [repeats.SHARD, 3])
def test_removed_words(spark, texts, shard, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", shard)
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_words(documents).collect()}
    words = [(t or "").split() for t in texts]
    for i, gone in enumerate(_expected(words, 35)):
        assert got[i].kept_text == " ".join(w for w, g in zip(words[i], gone) if not g)
        assert (got[i].n_words, got[i].n_removed) == (len(words[i]), sum(gone))


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(documents).count() == 0
    assert remove_repeated_words(documents).count() == 0
