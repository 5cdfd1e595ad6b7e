"""Page extraction on small hand-written pages (made up for the test)."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from driftlens.operators import html_parse
from driftlens.operators import pages as P


def _parsed(spark, html: str, url: str = "u"):
    df = spark.createDataFrame([(url, html)], "archive_url string, html string")
    return P.parse_pages(df)


def test_text_and_taglines_of_small_page(spark):
    html = "<title>T</title><aside><h1>X</h1></aside><h1>Big <b>news</b></h1>"
    row = _parsed(spark, html).select(P.page_text(F.col("archive_url")).alias("t"), P.taglines().alias("g")).collect()[0]
    assert row["t"] == "[SOURCE] u\n\n[TITLE] T\n\n[CONTENT_START]\n\n[H1] Big news"
    assert row["g"] == {"h1": "X", "h1_1": "Bignews"}


RICH = (
    '<html><head><title>Page 1</title><meta name="description" content=" A description "> '
    '<meta property="og:description" content="Social"><meta property="og:title" content="Page 1">'
    '<meta name="keywords" content="en"></head><body>'
    '<nav><a href="/x">Home link text</a></nav>'
    '<ul class="breadcrumb"><li>Home</li></ul>'
    '<header class="hero"><h1>Big <b>news</b></h1><h2>Second line</h2></header>'
    '<main class="content"><p>short</p><p>A paragraph that is clearly longer than twenty.</p>'
    '<div>Sole text of this division, long enough.</div></main>'
    '<ol><li>one</li><li></li><li>three<ul><li>inner</li></ul></li></ol>'
    '<table><tr><th>k</th><th>v</th></tr><tr><td></td><td>en</td></tr><tr></tr></table>'
    '<blockquote>Quoted words</blockquote><img alt="An image text"><img alt="tiny">'
    '<a href="#top">Back to the top</a><a href="">no target here</a>'
    '<form><p>Hidden form paragraph that is long enough</p></form>'
    '<script>var s = "</p>";</script><!-- a comment -->'
    '<footer>Footer text that is longer than twenty characters</footer>'
    '<p class="tagline">We bring back <i>things</i></p>'
)


def test_rich_page_blocks(spark):
    parsed = _parsed(spark, RICH)
    text = parsed.select(P.page_text(F.col("archive_url"))).collect()[0][0]
    blocks = text.split("\n\n")
    assert blocks[:6] == [
        "[SOURCE] u",
        "[TITLE] Page 1",
        "[META_DESC] A description",
        "[OG_DESC] Social",
        "[KEYWORDS] en",
        "[CONTENT_START]",
    ]
    assert "[NAV_0] Home link text" in blocks
    assert "[HEADER_0] Big news Second line" in blocks
    assert "[H1] Big news" in blocks and "[H2] Second line" in blocks
    assert "[P_1] A paragraph that is clearly longer than twenty." in blocks
    assert not any(b.startswith("[P_0]") for b in blocks)
    assert "[OL_0_START]" in blocks and "[OL_0_ITEM_0] one" in blocks and "[OL_0_ITEM_2] three inner" in blocks
    assert "[OL_0_ITEM_1]" not in text and "[UL_1_ITEM_0] inner" in blocks
    assert "[TABLE_0_HEADER_0] k | v" in blocks and "[TABLE_0_ROW_1] en" in blocks and "[TABLE_0_END]" in blocks
    assert "[QUOTE_0] Quoted words" in blocks
    assert "[IMG_ALT_0] An image text" in blocks and not any(b.startswith("[IMG_ALT_1]") for b in blocks)
    assert "[LINK_0] Home link text -> /x" in blocks
    assert "[LINK_TEXT_1] Back to the top" in blocks and "[LINK_TEXT_2] no target here" in blocks
    assert "[FOOTER_0] Footer text that is longer than twenty characters" in blocks
    assert "[DIV_TEXT_0] Sole text of this division, long enough." in blocks
    assert "Hidden form" not in text and "var s" not in text and "comment" not in text and "Home\n" not in text
    main = [b for b in blocks if b.startswith("[MAIN_CONTENT")]
    assert len(main) == 2 and main[0] == main[1]
    order = [next(i for i, b in enumerate(blocks) if b.startswith(p)) for p in
             ("[NAV", "[HEADER", "[H1", "[MAIN", "[P_", "[OL_", "[TABLE", "[QUOTE", "[IMG", "[LINK", "[FOOTER", "[DIV")]
    assert order == sorted(order)


def test_rich_page_taglines(spark):
    got = _parsed(spark, RICH).select(P.taglines()).collect()[0][0]
    assert got == {
        "h1": "Bignews",
        ".hero h1": "Bignews",
        ".hero h2": "Second line",
        ".tagline": "We bring backthings",
        "meta_description": "A description",
        "og_description": "Social",
    }


def test_malformed_page(spark):
    html = '<p>Unclosed <b>bold paragraph with enough text<p>Second paragraph also long enough here<script>x="</p>"</script>'
    text = _parsed(spark, html).select(P.page_text(F.col("archive_url"))).collect()[0][0]
    assert text == (
        "[SOURCE] u\n\n[P_0] Unclosed bold paragraph with enough text\n\n[P_1] Second paragraph also long enough here"
    )


def test_empty_and_missing_bodies(spark):
    df = spark.createDataFrame([("a", ""), ("b", None)], "archive_url string, html string")
    rows = P.parse_pages(df).select(P.page_text(F.col("archive_url")), P.taglines()).orderBy(F.lit(1)).collect()
    assert sorted(r[0] for r in rows) == ["[SOURCE] a", "[SOURCE] b"]
    assert all(r[1] == {} for r in rows)


def test_pages_are_parsed_in_runs_of_bounded_size():
    pages = ["a" * 40, None, "b" * 60, "c" * 500, "", "d" * 90, "e" * 20]
    batch = pa.RecordBatch.from_pydict({"html": pages})
    runs = [r.column("html").to_pylist() for r in P.page_runs(batch, "html", most=100)]
    assert runs == [pages[:3], pages[3:4], pages[4:6], pages[6:]]
    assert [r.num_rows for r in P.page_runs(batch.slice(0, 0), "html")] == [0]


def test_a_parsed_page_leaves_no_cycles():
    gc.collect()
    gc.disable()
    try:
        html_parse.page_elements("<div><ul><li>one<li>two</ul><p>text</div>" * 50)
        assert not any(isinstance(x, html_parse.Node) for x in gc.get_objects())
    finally:
        gc.enable()
