"""Byte-pair encoding and decoding as streaming transducers.

A text may arrive in pieces of any length.  The encoder gives out a token as soon as no later
character can change it and holds back only what it must: the end of the last word and, inside a
very long word, the number of bytes that the merge list makes necessary.  The decoder gives out a
character as soon as its last byte is there.  So both need the same memory for texts of any length.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from driftlens.session import ship_package

VOCABULARY = "byte_bpe_50k.json"
# Characters read at once, and bytes of a very long word encoded at once.
READ = 1 << 16
LONG = 1 << 10
# Different words whose tokens a worker remembers before it starts anew.
REMEMBERED = 1 << 19


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file, with the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a word's known part its tokens can still change.

    Apply the merges one after another to two words that begin alike.  Where they part, a merge can
    take one more token from their common beginning: its left half, provided that its right half
    begins where the common part ends.  That right half then begins with the left half of the merge
    that last moved this place.  The longest chain of such left halves is the answer.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        moved = len(left) + max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(moved, reach.get(left, 0))
    return max(reach.values(), default=0)


def unknown_letters(definition: str) -> str:
    """Letters and numbers newer than the tokenizer's Unicode version, as ranges of a character class.

    The tokenizers library splits words before them, as before any other sign.
    """
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    letter = regex.compile(r"[\p{L}\p{N}]")
    ranges: list[list[int]] = []
    for code in chain(range(0xD800), range(0xE000, 0x110000)):
        char = chr(code)
        if unicodedata.category(char) == "Cn" and letter.match(char) and len(split("a" + char)) > 1 and len(split("1" + char)) > 1:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in ranges)


class Codec:
    """The tables of one vocabulary file.

    Words are split as byte-level vocabularies do it: endings such as 's, runs of letters, of numbers
    and of other characters, each with a space before it, and white space.
    """

    def __init__(self, definition: str, unknown: str = ""):
        parts = json.loads(definition)
        model, letters = parts["model"], byte_letters()
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or model["type"] != "BPE" or model["ignore_merges"]:
            raise ValueError("only byte-level BPE without normalisation is supported")
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.bytes = [b""] * (1 + max(chain(model["vocab"].values(), added.values())))
        for token, i in model["vocab"].items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.special = added
        self.specials = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.single = [model["vocab"][c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {(model["vocab"][a], model["vocab"][b]): i for i, (a, b) in enumerate(pairs)}
        self.merged = [model["vocab"][a + b] for a, b in pairs]
        self.lookahead = lookahead([(self.bytes[a], self.bytes[b]) for a, b in self.rank])
        self.longest = max(map(len, self.bytes))
        # Taking characters out of a class makes it slow, so texts without such characters are split by the plain ones.
        self._unknown = re.compile(f"[{unknown}]") if unknown else None
        self._plain, _ = _patterns("")
        self._careful, self.runs = _patterns(unknown)
        self.known: dict[str, tuple[int, ...]] = _Remembered(self)

    def split(self, text: str) -> list[str]:
        """The words of a text, without a gap."""
        careful = self._unknown and not text.isascii() and self._unknown.search(text)
        return (self._careful if careful else self._plain).findall(text)

    def merge(self, word: bytes) -> list[int]:
        """Tokens of one word: always the first merge of the list that fits, at its leftmost place."""
        rank, never = self.rank.get, len(self.merged)
        tokens = list(map(self.single.__getitem__, word))
        ranks = list(map(rank, zip(tokens, tokens[1:]), repeat(never)))
        while ranks:
            first = min(ranks)
            if first == never:
                break
            at = ranks.index(first)
            tokens[at] = self.merged[first]
            del tokens[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], tokens[at]), never)
            if at < len(ranks):
                ranks[at] = rank((tokens[at], tokens[at + 1]), never)
        return tokens


def _patterns(unknown: str) -> tuple[regex.Pattern, list[regex.Pattern]]:
    """The pattern of words, and those of runs of white space, letters, numbers and other characters."""
    but = f"--[{unknown}]" if unknown else ""
    letter, number = rf"[\p{{L}}{but}]", rf"[\p{{N}}{but}]"
    other = rf"[^\s{letter}{number}]"
    word = regex.compile(rf"(?V1) ?{letter}+| ?{number}+|'(?:[stmd]|re|ve|ll)| ?{other}+|\s+(?!\S)|\s+")
    return word, [regex.compile(f"(?V1){kind}*") for kind in (r"\s", letter, number, other)]


class _Remembered(dict):
    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self[word] = tuple(self.codec.merge(word.encode()))
        return tokens


class Encoder:
    """Tokens of one text that arrives in pieces: ``feed`` each piece, then ``finish``.

    ``special`` says whether the strings of special tokens become these tokens or count as plain text.
    """

    def __init__(self, codec: Codec, special: bool = True):
        self.codec = codec
        self._special = codec.specials if special else None
        # A special token may still form in the last characters.
        self._hold = max(map(len, codec.special)) - 1 if self._special else 0
        self._text = self._rest = ""
        # The kind of characters of a word too long to be held, and its bytes without tokens yet.
        self._run, self._word = None, b""

    def feed(self, text: str) -> list[int]:
        return self._read(text, False)

    def finish(self, text: str = "") -> list[int]:
        return self._read(text, True)

    def _read(self, text: str, last: bool) -> list[int]:
        text = self._text + text
        out, at = [], 0
        cut = len(text) if last else max(0, len(text) - self._hold)
        for found in self._special.finditer(text) if self._special else ():
            if not last and found.end() > cut:
                # A longer special token may still form here.
                cut = min(cut, found.start())
                break
            out += self._words(text[at : found.start()], True)
            out.append(self.codec.special[found.group()])
            at = found.end()
        self._text = text[cut:]
        rest = self._words(text[at:cut], last)
        return out + rest if out else rest

    def _words(self, text: str, last: bool) -> list[int]:
        """Tokens of all complete words; the rest is kept."""
        out: list[int] = []
        text, self._rest = self._rest + text, ""
        if self._run is not None:
            end = self._run.match(text).end()
            closed = last or end < len(text)
            if self._run is self.codec.runs[0] and not (last and end == len(text)):
                # The last white space before a word belongs to that word.
                end -= 1
            out += self._long(text[:end].encode(), closed)
            text = text[end:]
            if not closed:
                self._rest = text
                return out
            self._run = None
        words = self.codec.split(text)
        if not last:
            # A word is complete if another one follows and no ending such as 'll can still form.
            start = len(text)
            while words and (start == len(text) or start - len(words[-1]) + 3 > len(text)):
                start -= len(words.pop())
            self._rest = text[start:]
            if len(self._rest) > LONG:
                self._run = next(run for run in self.codec.runs if run.fullmatch(self._rest[-1]))
                self._word, self._rest = self._rest[0].encode(), self._rest[1:]
        out += chain.from_iterable(map(self.codec.known.__getitem__, words))
        return out

    def _long(self, part: bytes, last: bool) -> list[int]:
        """Tokens of a very long word that no later byte can change; of all its rest if it ends here."""
        out: list[int] = []
        data, step = self._word + part, LONG + self.codec.longest
        while len(data) > step + self.codec.lookahead:
            tokens = self.codec.merge(data[: step + self.codec.lookahead])
            ends = list(accumulate(len(self.codec.bytes[t]) for t in tokens))
            stable = bisect_right(ends, step)
            out += tokens[:stable]
            data = data[ends[stable - 1] :]
        self._word = b"" if last else data
        return out + self.codec.merge(data) if last else out


class Decoder:
    """Text of a token sequence that arrives in pieces; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, codec: Codec):
        self._bytes = codec.bytes.__getitem__
        self._text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: Iterable[int], last: bool = False) -> str:
        return self._text.decode(b"".join(map(self._bytes, tokens)), last)


@lru_cache(2)
def codec(definition: str, unknown: str) -> Codec:
    return Codec(definition, unknown)


def vocabulary(path: str | None = None) -> tuple[str, str]:
    """The arguments of ``codec`` for a vocabulary file, by default the one in the folder TOKENIZER_DIR.

    Read by the program that starts the job; the tasks get its content.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    return definition, unknown_letters(definition)


def tokens_of(codec: Codec, text: str | None, special: bool = True) -> Iterator[list[int]]:
    """Tokens of a whole text, piece by piece; none for null."""
    text, encoder = text or "", Encoder(codec, special)
    last = max(0, len(text) - 1) // READ * READ
    for at in range(0, last, READ):
        yield encoder.feed(text[at : at + READ])
    yield encoder.finish(text[last:])


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (array of int), the tokens of every row of ``documents`` (doc_id, text).

    The tokens are those of the tokenizers library for the vocabulary file at ``path``, strings of
    special tokens included.  Null and empty texts have none; repeated rows each get their row; other
    columns are ignored.
    """
    ship_package(documents.sparkSession)
    tables = vocabulary(path)

    def run(batches):
        known = codec(*tables)
        for batch in batches:
            found = [np.fromiter(chain.from_iterable(tokens_of(known, t.as_py())), np.int32) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Rows of ``encoded`` (doc_id, ids) with ``text``, the text of their tokens; other columns are ignored.

    Null and empty token lists give an empty text, null tokens nothing.
    """
    ship_package(encoded.sparkSession)
    tables = vocabulary(path)

    def run(batches):
        known = codec(*tables)
        for batch in batches:
            texts = []
            for row in batch.column("ids"):
                ids, decoder = row.values.drop_null() if row.is_valid else [], Decoder(known)
                parts = [decoder.feed(ids[at : at + READ].to_numpy()) for at in range(0, len(ids), READ)]
                texts.append("".join([*parts, decoder.feed((), True)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, ids array<int>, text string")
