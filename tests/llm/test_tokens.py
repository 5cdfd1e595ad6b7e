"""Byte-pair encoding and token alignment against the tokenizer libraries and brute force, on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftlens.llm import byte_pairs, token_alignment

PARTS = [
    "<|endoftext|>", "<|endof", "'ll", "'l", "l", " ", "  ", "\n", "\t\n  ", "word", "é", "ß", "漢字", "123", "½", "!!", "-" * 36, "a" * 50, "ab" * 30,
    "=" * 40, " " * 70, "x y", "I'm", "'RE", "'", "\x1c", "\x00", "▁", "՘", "\U00031350", "ing" * 20, "guarantee" * 9, "0" * 60, "\U0001f600",
]


def _texts(n):
    draw = random.Random(1)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.codec(*byte_pairs.vocabulary())


@pytest.mark.parametrize("long", [8, 1 << 10])
def test_texts_cut_anywhere_give_the_librarys_tokens(library, codec, monkeypatch, long):
    monkeypatch.setattr(byte_pairs, "LONG", long)
    draw = random.Random(long)
    for text in _texts(1000):
        encoder, tokens, at = byte_pairs.Encoder(codec), [], 0
        while at < len(text):
            end = at + draw.randint(1, 40)
            tokens += encoder.feed(text[at:end])
            at = end
        tokens += encoder.finish()
        assert tokens == library.encode(text, add_special_tokens=False).ids, text


def test_any_tokens_decode_as_in_the_library(library, codec):
    draw = random.Random(2)
    for _ in range(1000):
        tokens, decoder = [draw.randrange(len(codec.bytes)) for _ in range(8)], byte_pairs.Decoder(codec)
        assert "".join([*(decoder.feed([t]) for t in tokens), decoder.feed([], True)]) == library.decode(tokens, skip_special_tokens=False)


def test_memory_for_a_long_word_is_bounded(codec):
    encoder = byte_pairs.Encoder(codec)
    n = 0
    for _ in range(200):
        n += len(encoder.feed("qjxz" * 300))
        assert len(encoder._word) + len(encoder._rest) + len(encoder._text) <= 1200 + byte_pairs.LONG + codec.longest + codec.lookahead + 64
    assert n + len(encoder.finish()) == len(codec.merge(b"qjxz" * 300)) * 200


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=12), st.text("ab", max_size=14), st.text("ab", max_size=8), st.text("ab", max_size=8))
def test_lookahead_suffices_for_any_merge_list(picks, start, one, other):
    tokens, merges = [b"a", b"b"], []
    for i, j in picks:
        pair = tokens[i % len(tokens)], tokens[j % len(tokens)]
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))

    def ends(text):
        parts = [bytes([c]) for c in text.encode()]
        for pair in merges:
            at = 0
            while at < len(parts) - 1:
                if tuple(parts[at : at + 2]) == pair:
                    parts[at : at + 2] = [b"".join(pair)]
                at += 1
        return np.cumsum([len(p) for p in parts]).tolist()

    safe = len(start) - byte_pairs.lookahead(merges)
    assert [e for e in ends(start + one) if e <= safe] == [e for e in ends(start + other) if e <= safe]


def test_encode_and_decode_tables(spark, library):
    texts = [*_texts(50), None, "", "wörd " * 40_000, "x" * 200_000]
    rows = [*((i, t, 0) for i, t in enumerate(texts)), (0, texts[0], 1), (None, "no id", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = byte_pairs.decode(byte_pairs.encode(df)).collect()
    assert Counter((r.doc_id, r.text, tuple(r.ids)) for r in got) == Counter((i, t or "", tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    assert byte_pairs.encode(df.limit(0)).collect() == []
    assert [r.text for r in byte_pairs.decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).collect()] == [""]


@pytest.mark.parametrize("steps, read", [(1 << 16, 1 << 20), (7, 100)])
def test_alignment(spark, library, monkeypatch, steps, read):
    monkeypatch.setattr(token_alignment, "STEPS", steps)
    monkeypatch.setattr(token_alignment, "READ", read)
    known = token_alignment.Tokenizers(*token_alignment._tables(None, None))
    texts = [*_texts(80), None, "", "the hidden harbour of the island", "the the the"]
    rows = [*((i, t, "x") for i, t in enumerate(texts)), (1, texts[1], None), (None, "no id", None)]
    library.encode_special_tokens = True
    expected, counts = [], Counter()
    for i, text, _ in rows:
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, known.b.encode(text or "")
        if not text or b"".join(known.b_bytes[x] for x in b) != b" " + text.encode():
            a, b = [], []
        a_ends, b_ends = ({int(e): i for e, i in zip(np.cumsum([len(t[x]) for x in ids], dtype=int), ids)} for t, ids in ((known.a.bytes, a), (known.b_bytes, b)))
        groups, start = [], 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append("|".join(",".join(str(x) for e, x in side.items() if start < e <= end) for side in (a_ends, b_ends)))
            start = end
        links = [(a_ends[e], b_ends[e]) for e in a_ends if e in b_ends]
        counts.update(links)
        expected.append((i, len(a), len(b), ";".join(groups), links))
    library.encode_special_tokens = False
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = Counter((i, a, b, g, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for i, a, b, g, links in expected)
    df = spark.createDataFrame(rows, "doc_id long, text string, links string")
    got = token_alignment.weigh_links(token_alignment.align(df)).drop("links").collect()
    assert Counter(map(tuple, got)) == want
    assert token_alignment.weigh_links(token_alignment.align(df.limit(0))).collect() == []
