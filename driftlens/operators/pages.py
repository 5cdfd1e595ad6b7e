"""Page extraction: labelled text blocks and taglines from downloaded HTML.

One ``mapInArrow`` pass parses every page into element records (``html_parse``).  Everything else
is Spark array expressions over those records: selecting elements of a kind, indexing them,
labelling them and assembling the page text.  Pages are independent, so there is no shuffle.

Block order in the page text is by kind, not by position on the page: source line, metadata,
``[CONTENT_START]`` (only after metadata), then navigation, headers, headings, main content,
paragraphs, lists, tables, quotes, image alt texts, links, footers and div texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from driftlens.functions.text import normalize_whitespace, py_strip
from driftlens.operators.html_parse import PRUNED_CLASSES, PRUNED_TAGS, page_elements
from driftlens.session import ship_package

S, B = StringType(), BooleanType()
ELEMENT = StructType(
    [
        StructField("tag", S), StructField("pruned", B), StructField("classes", ArrayType(S)),
        StructField("hero", B), StructField("banner", B), StructField("role", S), StructField("href", S),
        StructField("alt", S), StructField("text", S), StructField("tight", S), StructField("sole", S),
        StructField("items", ArrayType(S)),
        StructField("rows", ArrayType(StructType([StructField("has_th", B), StructField("cells", ArrayType(S))]))),
    ]
)
META = StructType([StructField("name", S), StructField("property", S), StructField("content", S), StructField("pruned", B)])
PAGE = StructType([StructField("title", S), StructField("metas", ArrayType(META)), StructField("elements", ArrayType(ELEMENT))])

# Tagline selectors in the order they are tried: (key, element predicate).
TAGLINE_MAX = 500
MAIN_SELECTORS = ["main", "[role='main']", ".main-content", ".content"]

# Markup parsed at a time, in bytes: element records take many times the memory of their page.
PARSED_BYTES = 1 << 20


def page_runs(batch: pa.RecordBatch, html: str, most: int = PARSED_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``most`` bytes of markup; a longer page stands alone."""
    start = held = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(html)), 0).to_pylist()):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ("archive_url",), html: str = "html") -> DataFrame:
    """The columns ``keep`` and ``page``, the parsed page struct; the only Python step of extraction.

    What is needed beside the page travels through, so that results need no join back to their input.
    Pages are parsed in short runs, so a task's memory depends on their size, not on their number.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(*dict.fromkeys([*keep, html]))
    out_schema = StructType([*rows.select(*keep).schema, StructField("page", PAGE)])
    page_type = to_arrow_schema(StructType([StructField("page", PAGE)])).field("page").type

    def run(batches):
        for b in (run for batch in batches for run in page_runs(batch, html)):
            parsed = pa.array([page_elements(h) for h in b.column(html).to_pylist()], page_type)
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in keep], parsed], [*keep, "page"])

    return rows.mapInArrow(run, out_schema)


def _kind(pred: Callable[[Column], Column]) -> Column:
    """Non-pruned elements matching ``pred``, in document order."""
    return F.filter(F.col("page.elements"), lambda e: pred(e) & ~e["pruned"])


def _labelled(elems: Column, make: Callable[[Column, Column], Column]) -> Column:
    """``make(element, index)`` for every element, dropping nulls (skipped elements keep their index)."""
    return F.filter(F.transform(elems, make), lambda x: x.isNotNull())


def _idx(i: Column) -> Column:
    return i.cast("string")


def _suffix(i: Column) -> Column:
    return F.when(i > 0, F.concat(F.lit("_"), _idx(i))).otherwise(F.lit(""))


def _has_class(e: Column, name: str) -> Column:
    return F.array_contains(e["classes"], name)


def _first_meta(attr: str, value: str, include_pruned: bool = False) -> Column:
    ms = F.filter(
        F.col("page.metas"),
        (lambda m: m[attr] == value) if include_pruned else (lambda m: (m[attr] == value) & ~m["pruned"]),
    )
    return py_strip(F.coalesce(F.try_element_at(ms, F.lit(1))["content"], F.lit("")))


def metadata_blocks() -> Column:
    title = py_strip(F.coalesce(F.col("page.title"), F.lit("")))
    desc = _first_meta("name", "description")
    og_desc = _first_meta("property", "og:description")
    og_title = _first_meta("property", "og:title")
    keywords = _first_meta("name", "keywords")
    parts = [
        F.when(title != "", F.concat(F.lit("[TITLE] "), title)),
        F.when(desc != "", F.concat(F.lit("[META_DESC] "), desc)),
        F.when(og_desc != "", F.concat(F.lit("[OG_DESC] "), og_desc)),
        F.when((og_title != "") & (og_title != title), F.concat(F.lit("[OG_TITLE] "), og_title)),
        F.when(keywords != "", F.concat(F.lit("[KEYWORDS] "), keywords)),
    ]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def region_blocks(tag: str, label: str, min_len: int) -> Column:
    return _labelled(
        _kind(lambda e: e["tag"] == tag),
        lambda e, i: F.when(F.length(e["text"]) > min_len, F.concat(F.lit(f"[{label}_"), _idx(i), F.lit("] "), e["text"])),
    )


def _level_blocks(level: int) -> Column:
    tag, label = f"h{level}", f"[H{level}"
    return _labelled(
        _kind(lambda e: e["tag"] == tag),
        lambda e, i: F.when(F.length(e["text"]) > 0, F.concat(F.lit(label), _suffix(i), F.lit("] "), e["text"])),
    )


def heading_blocks() -> Column:
    return F.concat(*[_level_blocks(level) for level in range(1, 7)])


def _main_pred(selector: str) -> Callable[[Column], Column]:
    return {
        "main": lambda e: e["tag"] == "main",
        "[role='main']": lambda e: F.coalesce(e["role"] == "main", F.lit(False)),
        ".main-content": lambda e: _has_class(e, "main-content"),
        ".content": lambda e: _has_class(e, "content"),
    }[selector]


def main_content_blocks() -> Column:
    """For each main-content selector, the first match longer than 50 characters."""
    per_selector = []
    for sel in MAIN_SELECTORS:
        found = _labelled(
            _kind(_main_pred(sel)),
            lambda e, i: F.when(
                F.length(e["text"]) > 50, F.concat(F.lit("[MAIN_CONTENT"), _suffix(i), F.lit("] "), e["text"])
            ),
        )
        per_selector.append(F.slice(found, 1, 1))
    return F.concat(*per_selector)


def prose_blocks() -> Column:
    return region_blocks("p", "P", 20)


def quote_blocks() -> Column:
    return region_blocks("blockquote", "QUOTE", 0)


def div_blocks() -> Column:
    return _labelled(
        _kind(lambda e: e["tag"] == "div"),
        lambda e, i: F.when(
            F.length(py_strip(e["sole"])) > 30, F.concat(F.lit("[DIV_TEXT_"), _idx(i), F.lit("] "), py_strip(e["sole"]))
        ),
    )


def list_blocks() -> Column:
    lists = _kind(lambda e: e["tag"].isin("ul", "ol"))

    def one(e: Column, i: Column) -> Column:
        kind = F.when(e["tag"] == "ol", F.lit("OL")).otherwise(F.lit("UL"))
        head = F.concat(F.lit("["), kind, F.lit("_"), _idx(i))
        items = _labelled(
            e["items"],
            lambda t, j: F.when(F.length(t) > 0, F.concat(head, F.lit("_ITEM_"), _idx(j), F.lit("] "), t)),
        )
        return F.when(
            F.size(e["items"]) > 0,
            F.concat(F.array(F.concat(head, F.lit("_START]"))), items, F.array(F.concat(head, F.lit("_END]")))),
        )

    return F.flatten(_labelled(lists, one))


def table_blocks() -> Column:
    tables = _kind(lambda e: e["tag"] == "table")

    def one(e: Column, i: Column) -> Column:
        head = F.concat(F.lit("[TABLE_"), _idx(i))

        def row(r: Column, j: Column) -> Column:
            text = F.array_join(F.filter(r["cells"], lambda c: F.length(c) > 0), " | ")
            kind = F.when(r["has_th"], F.lit("_HEADER_")).otherwise(F.lit("_ROW_"))
            return F.when(
                (F.size(r["cells"]) > 0) & (F.length(text) > 0), F.concat(head, kind, _idx(j), F.lit("] "), text)
            )

        rows = _labelled(e["rows"], row)
        return F.when(
            F.size(e["rows"]) > 0,
            F.concat(F.array(F.concat(head, F.lit("_START]"))), rows, F.array(F.concat(head, F.lit("_END]")))),
        )

    return F.flatten(_labelled(tables, one))


def image_alt_blocks() -> Column:
    return _labelled(
        _kind(lambda e: e["tag"] == "img"),
        lambda e, i: F.when(F.length(e["alt"]) > 5, F.concat(F.lit("[IMG_ALT_"), _idx(i), F.lit("] "), e["alt"])),
    )


def link_blocks() -> Column:
    def one(e: Column, i: Column) -> Column:
        text, href = e["text"], F.coalesce(e["href"], F.lit(""))
        ok = (F.length(text) > 5) & (F.length(text) < 200)
        target = (href != "") & ~href.startswith("#")
        return F.when(
            ok,
            F.when(target, F.concat(F.lit("[LINK_"), _idx(i), F.lit("] "), text, F.lit(" -> "), href)).otherwise(
                F.concat(F.lit("[LINK_TEXT_"), _idx(i), F.lit("] "), text)
            ),
        )

    return _labelled(_kind(lambda e: e["tag"] == "a"), one)


def content_blocks() -> Column:
    return F.concat(
        region_blocks("nav", "NAV", 10),
        region_blocks("header", "HEADER", 10),
        heading_blocks(),
        main_content_blocks(),
        prose_blocks(),
        list_blocks(),
        table_blocks(),
        quote_blocks(),
        image_alt_blocks(),
        link_blocks(),
        region_blocks("footer", "FOOTER", 20),
        div_blocks(),
    )


def page_text(url: Column) -> Column:
    """The labelled page text: blocks joined by blank lines, then white space normalised."""
    meta = metadata_blocks()
    start = F.when(F.size(meta) > 0, F.array(F.lit("[CONTENT_START]"))).otherwise(F.array().cast("array<string>"))
    blocks = F.concat(F.array(F.concat(F.lit("[SOURCE] "), url)), meta, start, content_blocks())
    return normalize_whitespace(F.array_join(blocks, "\n\n"))


def _tagline_entries(key: str, pred: Callable[[Column], Column]) -> Column:
    elems = F.filter(F.col("page.elements"), pred)
    return _labelled(
        elems,
        lambda e, i: F.when(
            (F.length(e["tight"]) > 0) & (F.length(e["tight"]) < TAGLINE_MAX),
            F.struct(
                F.when(i > 0, F.concat(F.lit(key + "_"), _idx(i))).otherwise(F.lit(key)).alias("key"),
                e["tight"].alias("value"),
            ),
        ),
    )


def taglines() -> Column:
    """Taglines of the whole (unpruned) page as a map from selector key to text."""
    parts = [
        _tagline_entries("h1", lambda e: e["tag"] == "h1"),
        _tagline_entries(".hero h1", lambda e: (e["tag"] == "h1") & e["hero"]),
        _tagline_entries(".hero h2", lambda e: (e["tag"] == "h2") & e["hero"]),
        _tagline_entries(".banner h1", lambda e: (e["tag"] == "h1") & e["banner"]),
        _tagline_entries(".tagline", lambda e: _has_class(e, "tagline")),
        _tagline_entries(".slogan", lambda e: _has_class(e, "slogan")),
    ]
    for key, attr, value in (("meta_description", "name", "description"), ("og_description", "property", "og:description")):
        content = _first_meta(attr, value, include_pruned=True)
        parts.append(
            F.filter(
                F.array(F.when((F.length(content) > 0) & (F.length(content) < TAGLINE_MAX), F.struct(F.lit(key).alias("key"), content.alias("value")))),
                lambda x: x.isNotNull(),
            )
        )
    return F.map_from_entries(F.concat(*parts))


def element_rows(parsed: DataFrame, key: str = "archive_url") -> DataFrame:
    """One row per element that is left after pruning, with its position on the page."""
    return parsed.select(key, F.posexplode("page.elements").alias("pos", "e")).where(~F.col("e.pruned")).select(
        key,
        F.col("pos").cast("int"),
        F.col("e.tag").alias("tag"),
        F.col("e.classes").alias("classes"),
        F.col("e.pruned").alias("pruned"),
        F.coalesce(F.col("e.text"), F.col("e.tight"), F.col("e.alt"), F.col("e.sole")).alias("text"),
    )


BOILERPLATE = {"tags": sorted(PRUNED_TAGS), "classes": sorted(PRUNED_CLASSES)}
