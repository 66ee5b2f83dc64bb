"""Statement links and main text from raw HTML pages.

Pages are parsed one by one inside Arrow batches with the standard
library's ``html.parser`` (nested tags rule out regular expressions); Spark
partitions the pages and joins links to pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_HIDDEN = {"script", "style", "template"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> _Node:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _below(node, enter=lambda tag: True):
    """Everything below ``node`` in page order, without what lies in elements that ``enter`` refuses.

    A stack of iterators, as unclosed tags can nest to any depth.
    """
    stack = [iter(node.children)]
    while stack:
        for c in stack[-1]:
            yield c
            if not isinstance(c, str) and enter(c.tag):
                stack.append(iter(c.children))
                break
        else:
            stack.pop()


def _strings(node):
    return (c for c in _below(node, lambda tag: tag not in _HIDDEN) if isinstance(c, str))


def visible_text(node) -> str:
    """Text pieces, each stripped, empty ones dropped, joined by single spaces."""
    return " ".join(s.strip() for s in _strings(node) if s.strip())


def _walk(node):
    return (c for c in _below(node) if not isinstance(c, str))


def _class_matches(value: str, pattern: re.Pattern) -> bool:
    return any(pattern.search(part) for part in value.split()) or bool(pattern.search(value))


# Containers that hold a statement's body, tried in this order.
MAIN_TEXT_SELECTORS = (("class", r"col-xs-12.*col-sm-8"), ("id", r"^article$"), ("class", r"^release-info$"))


def main_text(html: str, selectors=MAIN_TEXT_SELECTORS, fallback_chars: int = 5000) -> str:
    """Text of the first div matching a selector (tried in order), else the
    first ``fallback_chars`` characters of the page text."""
    root = parse(html)
    divs = [n for n in _walk(root) if n.tag == "div"]
    for attr, pattern in selectors:
        rx = re.compile(pattern)
        for d in divs:
            value = d.attrs.get(attr)
            if value is None:
                continue
            ok = _class_matches(value, rx) if attr == "class" else bool(rx.search(value))
            if ok:
                return visible_text(d)
    return visible_text(root)[:fallback_chars]


def links(html: str, page_url: str, text_terms=("press release", "statement"), href_part="/newsevents/pressreleases/monetary") -> list[str]:
    """Hrefs of anchors whose visible text mentions a term and whose href holds
    ``href_part``; a root-relative href gets the page's scheme and host."""
    m = re.match(r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/]+)", page_url or "")
    base = m.group(1) if m else ""
    out = []
    for a in _walk(parse(html)):
        if a.tag != "a" or "href" not in a.attrs:
            continue
        href = a.attrs["href"]
        text = visible_text(a).strip().lower()
        if any(t in text for t in text_terms) and href_part in href:
            out.append(base + href if href.startswith("/") else href)
    return out


def extract_links_batches(batches):
    for pdf in batches:
        rows = []
        for url, year, html in zip(pdf["url"], pdf["year"], pdf["html"]):
            for i, href in enumerate(links(html or "", url)):
                rows.append((url, int(year), i, href))
        yield pd.DataFrame(rows, columns=["page_url", "year", "link_no", "link_url"])


def extract_text_batches(batches):
    for pdf in batches:
        texts = [main_text(h) if isinstance(h, str) else None for h in pdf["html"]]
        yield pd.DataFrame({"url": pdf["url"], "text": texts})
