"""Text column functions: slugs, white space, line splitting, fingerprints and shingles.

All of them are built-in Spark expressions, so they run inside whole-stage code generation or
the interpreted array functions, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of white space (str.isspace): Unicode White_Space plus the separators \x1c-\x1f.
WHITESPACE = r"[\s\x1c-\x1f]"
UNICODE_WS_RUN = r"(?U)" + WHITESPACE + "+"
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Line boundaries of Python's str.splitlines, with CRLF as one break.
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

# Word characters in Python's Unicode sense: letters, numbers and underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def path_slug(path: Column) -> Column:
    """File-safe slug of a URL path.

    Every run of characters other than ASCII letters, digits and ``-`` becomes one ``-``, then
    ``-`` is trimmed from both ends; an empty result is ``home``.  Case is kept, so ``/a_b/`` and
    ``/a-b/`` share the slug ``a-b``.
    """
    dashed = F.regexp_replace(path, r"[^A-Za-z0-9-]+", "-")
    trimmed = F.regexp_replace(dashed, r"^-+|-+$", "")
    return F.when(trimmed == "", F.lit("home")).otherwise(trimmed)


def py_strip(s: Column) -> Column:
    """Strip Unicode white space from both ends, as Python's ``str.strip()`` does."""
    return F.btrim(s, F.lit(WHITESPACE_CHARS))


def normalize_whitespace(text: Column) -> Column:
    """Tidy white space.

    Runs of spaces and tabs become one space; three or more newlines become two; spaces next to a
    newline are removed; Unicode white space is stripped from both ends.  Carriage returns and
    non-breaking spaces inside the text stay.  Applying it twice can change the text again.

    One pass does it: newlines keep two of a run and lose the spaces behind them, and a space goes if
    another one or a newline follows.
    """
    spaced = F.replace(text, F.lit("\t"), F.lit(" "))
    return py_strip(F.regexp_replace(spaced, r"(\n\n?+)(?:\n+ *| +)| (?=[ \n])", "$1"))


def split_lines(text: Column) -> Column:
    """Lines of a text, split like Python's ``str.splitlines()``.

    Any line break ends a line; one final empty piece is dropped, so an empty text has no lines.
    """
    parts = F.split(text, LINE_BREAK, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def strip_source_lines(text: Column) -> Column:
    """Drop lines starting with ``[SOURCE]`` and rejoin the rest with one newline.

    The blank line after a source line stays, so a cleaned snapshot text starts with a newline.
    """
    kept = F.filter(split_lines(text), lambda line: ~line.startswith("[SOURCE]"))
    return F.array_join(kept, "\n")


def text_hash(text: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of a text."""
    return F.sha1(text.cast("binary"))


def char_length(text: Column) -> Column:
    """Number of Unicode code points."""
    return F.length(text).cast("long")


def folded(text: Column) -> Column:
    """A text as 3-grams see it: lower-cased, every run of white space one space, nothing trimmed."""
    return F.regexp_replace(F.lower(text), UNICODE_WS_RUN, " ")


def shingle_set(text: Column) -> Column:
    """Distinct character 3-grams of a folded text.

    The zero-width look-ahead finds every start position; the trailing ``.``
    advances by one whole code point, so characters outside the BMP are never split.
    """
    return F.array_distinct(F.regexp_extract_all(folded(text), F.lit(r"(?s)(?=(.{3}))."), F.lit(1)))


def jaccard_distance(a: Column, b: Column) -> Column:
    """One minus intersection over union of two sets given as distinct arrays; 0 for two empty sets.

    Both sets are bound once through a one-element ``transform``, so each is built a single time
    however often the formula refers to it.
    """

    def formula(s: Column) -> Column:
        inter = F.size(F.array_intersect(s["a"], s["b"]))
        union = F.size(s["a"]) + F.size(s["b"]) - inter
        return F.when(union == 0, F.lit(0.0)).otherwise(1.0 - inter / union)

    return F.element_at(F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), formula), 1)


def round4(x: Column) -> Column:
    """Round to four decimals, ties to even on the scaled value."""
    return F.rint(x * 10000.0) / 10000.0


# A block label such as [TITLE], [P_3] or [UL_0_ITEM_2]: upper-case letters, digits, underscores.
BLOCK_LABEL = r"\[([A-Z][A-Z0-9_]*)\]"
BLOCK_START = r"\n(?=\[[A-Z][A-Z0-9_]*\])"
# Numeric parts of a label, dropped to get its kind (P_3 -> P, UL_0_ITEM_2 -> UL_ITEM).
LABEL_INDEX = r"_[0-9]+(?=_|$)"


def labelled_blocks(text: Column) -> Column:
    """Blocks of a labelled text in order, as ``array<struct<kind, text>>``.

    A block starts on a line that opens with a label and runs to the next such line.  Its kind is
    the label without numeric parts (``H2_1`` -> ``H2``, ``TABLE_0_ROW_4`` -> ``TABLE_ROW``); its
    text is the rest, white space stripped.  Text before the first label belongs to no block.
    """

    def block(part: Column) -> Column:
        s = py_strip(part)
        return F.struct(
            F.regexp_replace(F.regexp_extract(s, "^" + BLOCK_LABEL, 1), LABEL_INDEX, "").alias("kind"),
            py_strip(F.regexp_replace(s, "^" + BLOCK_LABEL, "")).alias("text"),
        )

    return F.filter(F.transform(F.split(text, BLOCK_START, -1), block), lambda b: b["kind"] != "")


# Scheme, optional user part, then the host up to the port, path, query or fragment.
HOST_PATTERN = r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL without a leading ``www.``; null when there is none."""
    host = F.lower(F.regexp_extract(url, HOST_PATTERN, 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)
