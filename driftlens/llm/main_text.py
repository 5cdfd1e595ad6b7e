"""Main text of web pages by tree scoring.

Paragraphs pass points for their length and commas to the elements around them, discounted by how
much of the text is links; the best container is kept with those siblings that look like text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
# Elements whose text stands on lines of its own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article.
CLUTTER = frozenset("nav footer aside form menu dialog button select svg head".split())
CLUTTER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I
)
# Names that tell of a page's state or layout ("has-sidebar", "comments-open") and not of what the element is.
STATES = re.compile(r"(?:^|[_-])(?:has|have|no|not|with|without|is|hide|show|open|closed|enabled|disabled|layout)(?:$|[_-])", re.I)
# Texts beside the article that may outweigh it and hold article elements themselves.
OTHERS = re.compile(r"(?:^|[_-])(?:comments?|commentlist|disqus|related|replies|respond|consent|cookies?)(?:$|[_-])", re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ROOTS = frozenset(("article", "main"))
PARAGRAPHS = frozenset("p pre blockquote td dd li".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Page:
    """Elements of one page as parallel lists, and its text blocks in page order."""

    def __init__(self, html: str):
        self.tag, self.parent, self.clutter = ["#page"], [0], [""]
        self.blocks: list[tuple[int, str, int]] = []
        self._text: list[str] = []
        self._links = 0
        self._read(html)
        self._drop_clutter()

    def _read(self, html: str) -> None:
        stack, depth, at = [0], {"#page": 1}, 0
        block = [0]

        def close(name: str) -> None:
            while True:
                last = stack.pop()
                depth[self.tag[last]] -= 1
                if block[-1] == last:
                    self._flush(block.pop())
                if self.tag[last] == name:
                    return

        for token in TOKEN.finditer(html):
            self._add(html[at : token.start()], depth.get("a", 0))
            at = token.end()
            name = (token["tag"] or "").lower()
            if not name:
                continue
            if token["end"]:
                if depth.get(name, 0):
                    close(name)
                continue
            if name in BLOCKS:
                if depth.get("p", 0):
                    close("p")
                if name == "li" and self.tag[stack[-1]] == "li":
                    close("li")
            if name in VOID:
                # Images and break opportunities stand inside words and lines without parting them.
                self._text.append(" " if name in ("br", "hr") else "")
                continue
            self.tag.append(name)
            self.parent.append(stack[-1])
            self.clutter.append(self._clutter_kind(name, token["attrs"], depth))
            stack.append(len(self.tag) - 1)
            depth[name] = depth.get(name, 0) + 1
            if name in BLOCKS:
                self._flush(block[-1])
                block.append(stack[-1])
            elif self.clutter[-1]:
                # Inline clutter (a button, say) gets a block of its own, which is then left out.
                self._flush(block[-1])
                block.append(stack[-1])
        self._add(html[at:], depth.get("a", 0))
        while block:
            self._flush(block.pop())

    @staticmethod
    def _clutter_kind(name: str, attrs: str, depth: dict) -> str:
        """What marks an element as clutter: its "tag", its "name", a name of "others"; empty if nothing does."""
        if name in CLUTTER or name == "header" and not any(depth.get(r, 0) for r in ROOTS):
            return "name" if name == "form" else "tag"
        if not attrs or name in ROOTS or name in ("html", "body"):
            return ""
        names = [x for m in NAMES.finditer(attrs) for x in (m[1] or m[2] or m[3] or "").split() if CLUTTER_NAMES.search(x) and not STATES.search(x)]
        return "others" if any(OTHERS.search(x) for x in names) else "name" if names else ""

    def _drop_clutter(self) -> None:
        """Leave out the blocks below clutter, unless the clutter is a wrapper around the article.

        A wrapper holds over half of the text in article and main elements or, on a page without
        them, over half of all text outside links.  Comments and the like do not count, and are no
        wrappers unless they hold the page's main element or title.
        """
        n = len(self.tag)
        lead = [t in ("main", "h1") for t in self.tag]
        for i in range(n - 1, 0, -1):
            lead[self.parent[i]] |= lead[i]
        others, root = [False] * n, [False] * n
        for i in range(1, n):
            others[i] = others[self.parent[i]] or self.clutter[i] == "others" and not lead[i]
            root[i] = not others[i] and (root[self.parent[i]] or self.tag[i] in ROOTS)
        rooted = any(root[block] for block, _, _ in self.blocks)
        held = [0] * n
        for block, text, linked in self.blocks:
            if root[block] if rooted else not others[block]:
                held[block] += len(text) - linked
        for i in range(n - 1, 0, -1):
            held[self.parent[i]] += held[i]
        out = [False] * n
        for i in range(1, n):
            wrapper = 2 * held[i] > held[0] and (self.clutter[i] != "tag" or rooted and not root[self.parent[i]])
            out[i] = out[self.parent[i]] or bool(self.clutter[i]) and not wrapper
        self.blocks = [x for x in self.blocks if not out[x[0]]]

    def _add(self, text: str, in_link: int) -> None:
        if text:
            self._text.append(text)
            self._links += len(text) if in_link else 0

    def _flush(self, block: int) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text:
                self.blocks.append((block, text, min(self._links, len(text))))
            self._text, self._links = [], 0


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty if there is none."""
    page = _Page(html or "")
    if not page.blocks:
        return ""
    points: dict[int, float] = {}
    size: dict[int, int] = {}
    links: dict[int, int] = {}
    for block, text, linked in page.blocks:
        size[block] = size.get(block, 0) + len(text)
        links[block] = links.get(block, 0) + linked
        holder = page.parent[block] if page.tag[block] in PARAGRAPHS | HEADINGS else block
        if page.tag[block] not in HEADINGS:
            score = 1 + text.count(",") + min(len(text) / 100, 3)
            points[holder] = points.get(holder, 0) + score
            points[page.parent[holder]] = points.get(page.parent[holder], 0) + score / 2
    # Children come after their parents, so one backward pass sums whole subtrees.
    for i in range(len(page.tag) - 1, 0, -1):
        if i in size:
            size[page.parent[i]] = size.get(page.parent[i], 0) + size[i]
            links[page.parent[i]] = links.get(page.parent[i], 0) + links[i]

    def density(i: int) -> float:
        return links.get(i, 0) / max(1, size.get(i, 0))

    score = {i: p * (1 - density(i)) for i, p in points.items()}
    best = max(score, key=lambda i: (score[i], -i)) if score else page.blocks[0][0]
    up = best
    while up:
        if page.tag[up] in ROOTS:
            best = up
        up = page.parent[up]
    kept = {best}
    if best and page.tag[best] not in ROOTS:
        for i, parent in enumerate(page.parent):
            textual = page.tag[i] in PARAGRAPHS | HEADINGS or score.get(i, 0) >= 0.2 * score.get(best, 0)
            if parent == page.parent[best] and i and textual and density(i) < 0.3:
                kept.add(i)
    inside = [i in kept for i in range(len(page.tag))]
    for i in range(1, len(page.tag)):
        inside[i] = inside[i] or inside[page.parent[i]]
    return " ".join(text for block, text, _ in page.blocks if inside[block])


def _extract(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())], [*batch.schema.names[:-1], "text"]
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the main text of every row of ``pages`` (page_id, url, html).

    A page without an article, empty or null gives an empty text; repeated rows each get their row;
    other columns are ignored.  Pages are parsed whole and one at a time.
    """
    ship_package(pages.sparkSession)
    ids = pages.select("page_id", "url").schema
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ids)
    return pages.select("page_id", "url", F.col("html")).mapInArrow(_extract, f"{schema}, text string")
