"""Parsing one HTML page into the elements the extraction jobs select from.

This is the per-row Python step of page extraction: the standard library's tokenizer plus a few
tree-building rules for malformed markup.  It returns flat element records; choosing, labelling,
indexing and assembling blocks happens in Spark expressions (``operators.pages``).

Tree rules: void tags never open; a block start tag closes an open ``p``; a new ``li``, ``tr``,
``td`` or ``th`` closes the previous one in the same list, table or row; an end tag closes every
element opened inside it and is ignored when nothing matches; the end of input closes the rest.
Comments are not text, nor is the content of ``script``, ``style`` or ``template``.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "keygen"}
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
    "ol", "p", "pre", "section", "table", "ul",
}
NO_TEXT = {"script", "style", "template"}

# Boilerplate removed before building the labelled text: tags, then classes.
PRUNED_TAGS = {"script", "style", "noscript", "template", "svg", "canvas", "iframe", "form", "aside"}
PRUNED_CLASSES = {"breadcrumb", "pagination", "social-links", "footer-links"}

# Elements the extraction jobs can select.
TEXT_TAGS = {"nav", "header", "h1", "h2", "h3", "h4", "h5", "h6", "main", "p", "blockquote", "a", "footer"}
SELECTED_CLASSES = {"main-content", "content", "tagline", "slogan", "hero", "banner"}


UNSET = object()


class Node:
    """An element; it does not refer to its parent, so that a page's memory is free as soon as it is done."""

    __slots__ = ("tag", "attrs", "children", "classes", "prunes", "sole")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = (attrs.get("class") or "").split()
        self.prunes = tag in PRUNED_TAGS or not PRUNED_CLASSES.isdisjoint(self.classes)
        self.sole = UNSET


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.stack = [self.root]
        self.open: dict[str, int] = {}

    def _close_to(self, i: int) -> None:
        for node in self.stack[i:]:
            self.open[node.tag] -= 1
            if not self.open[node.tag]:
                del self.open[node.tag]
        del self.stack[i:]

    def updatepos(self, i, j):
        """Nobody asks for line numbers, so none are counted."""
        return j

    def parse_marked_section(self, i, report=1):
        """Skip a ``<![...]>`` declaration whatever it holds; the text after it is kept."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def _open_index(self, tags, stop=()) -> int | None:
        if self.open.keys().isdisjoint(tags):
            return None
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stop:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = v if v is not None else ""
        if tag in CLOSES_P:
            i = self._open_index({"p"}, stop={"button", "table", "td", "th"})
            if i is not None:
                self._close_to(i)
        if tag == "li":
            i = self._open_index({"li"}, stop={"ul", "ol"})
            if i is not None:
                self._close_to(i)
        elif tag == "tr":
            i = self._open_index({"tr"}, stop={"table"})
            if i is not None:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = self._open_index({"td", "th"}, stop={"tr", "table"})
            if i is not None:
                self._close_to(i)
        node = Node(tag, amap)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        i = self._open_index({tag})
        if i is not None:
            self._close_to(i)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _strings(node: Node, pruned_view: bool, out: list) -> None:
    """Append the strings below ``node`` in page order; a stack of its own allows any nesting depth."""
    todo = list(reversed(node.children))
    while todo:
        ch = todo.pop()
        if isinstance(ch, str):
            out.append(ch)
        elif not (ch.tag in NO_TEXT or (pruned_view and ch.prunes)):
            todo.extend(reversed(ch.children))


def spaced_text(node: Node) -> str:
    """Descendant strings of the pruned page, each stripped, empty ones dropped, joined by a space."""
    parts: list = []
    _strings(node, True, parts)
    return " ".join(s for s in (p.strip() for p in parts) if s)


def tight_text(node: Node) -> str:
    """Descendant strings of the whole page, each stripped, joined with no separator."""
    parts: list = []
    _strings(node, False, parts)
    return "".join(p.strip() for p in parts)


def sole_string(node: Node) -> str | None:
    """The only string of an element reached through only-children, in the pruned page."""
    passed = []
    while node.sole is UNSET:
        passed.append(node)
        kids = [c for c in node.children if isinstance(c, str) or not c.prunes]
        if len(kids) != 1 or isinstance(kids[0], str):
            node.sole = kids[0] if len(kids) == 1 else None
        else:
            node = kids[0]
    for n in passed:
        n.sole = node.sole
    return node.sole


def _descendants(node: Node, tags: set, pruned_view: bool):
    todo = list(reversed(node.children))
    while todo:
        ch = todo.pop()
        if isinstance(ch, str) or (pruned_view and ch.prunes):
            continue
        if ch.tag in tags:
            yield ch
        todo.extend(reversed(ch.children))


def page_elements(html: str | None) -> dict:
    """Title, meta tags and selectable elements of a page, in document order.

    Every element carries ``pruned`` (inside removed boilerplate) and only the fields its kind needs.
    """
    root = parse(html or "")
    title = None
    metas = []
    elems = []

    todo = [(ch, False, False, False) for ch in reversed(root.children)]
    while todo:
        ch, pruned, hero, banner = todo.pop()
        if isinstance(ch, str):
            continue
        p = pruned or ch.prunes
        tag = ch.tag
        if tag == "title" and title is None and not p:
            title = sole_string(ch) or ""
        if tag == "meta":
            a = ch.attrs
            metas.append({
                "name": a.get("name"), "property": a.get("property"), "content": a.get("content"), "pruned": p,
            })
        cls = set(ch.classes)
        role = ch.attrs.get("role")
        wanted = tag in TEXT_TAGS or tag in ("ul", "ol", "table", "img", "div") or role == "main" or (cls & SELECTED_CLASSES)
        if wanted:
            rec = {
                "tag": tag, "pruned": p, "classes": sorted(cls), "hero": hero, "banner": banner,
                "role": role, "href": None, "alt": None, "text": None, "tight": None, "sole": None,
                "items": None, "rows": None,
            }
            if not p:
                if tag in TEXT_TAGS or role == "main" or (cls & {"main-content", "content"}):
                    rec["text"] = spaced_text(ch)
                if tag == "a":
                    rec["href"] = ch.attrs.get("href", "")
                if tag == "img":
                    rec["alt"] = ch.attrs.get("alt", "")
                if tag == "div":
                    rec["sole"] = sole_string(ch)
                if tag in ("ul", "ol"):
                    rec["items"] = [spaced_text(li) for li in _descendants(ch, {"li"}, True)]
                if tag == "table":
                    rows = []
                    for tr in _descendants(ch, {"tr"}, True):
                        cells = list(_descendants(tr, {"td", "th"}, True))
                        rows.append({
                            "has_th": any(c.tag == "th" for c in cells),
                            "cells": [spaced_text(c) for c in cells],
                        })
                    rec["rows"] = rows
            if tag in ("h1", "h2") or (cls & {"tagline", "slogan"}):
                rec["tight"] = tight_text(ch)
            elems.append(rec)
        below = p, hero or "hero" in cls, banner or "banner" in cls
        todo.extend((c, *below) for c in reversed(ch.children))

    return {"title": title, "metas": metas, "elements": elems}
