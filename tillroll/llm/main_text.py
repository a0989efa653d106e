"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import load

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stay inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u"}
#: Elements that never hold the main text.
OUTSIDE = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select", "textarea", "iframe", "svg", "dialog"}
#: Class, id or role words that mark menus, notices, adverts and comments.
WORDS = (
    r"(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
)
NOTICE = re.compile(rf"(^|[\s_-]){WORDS}($|[\s_-])", re.I)
#: Elements whose id often repeats a heading, as in "related-work"; only a whole word or a mention of comments counts there.
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
TITLED_NOTICE = re.compile(rf"^{WORDS}$|(^|[_-])comments?($|[_-])", re.I)
#: Elements that can hold a whole article; others only hold parts of one.
HOLDERS = {"html", "body", "main", "article", "section", "div", "td"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


#: A text block: its tag path, the elements above it and its text.
Block = tuple[str, tuple[int, ...], str]


class Blocks(HTMLParser):
    """Collects the text blocks of a page, each with its tag path and the elements above it.

    Text in elements that never hold the main text is left out at once.  Which elements named like a notice are left
    out is known only at the end: such a name may also be that of a wrapper around the whole page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []
        self.found: list[tuple[str, tuple[int, ...], list[tuple[str, tuple[int, ...]]]]] = []
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.notices: set[int] = set()
        self.articles: dict[int, str] = {}
        self.count = 0

    def flush(self) -> None:
        if self.parts:
            above = [e for e in self.stack if e[0] not in INLINE]
            self.found.append(("/".join(e[0] for e in above), tuple(e[1] for e in above), self.parts))
            self.parts = []

    def blocks(self) -> list[Block]:
        """The blocks with text outside notices and forms.

        A form, or an element named like a notice, is one unless it holds the page's core or most of the core's text.  The core is
        the article element with the most text, or else the main element, if it has a quarter of the page's text.
        """
        size: dict[int, int] = defaultdict(int)
        total = 0
        for _, _, parts in self.found:
            for text, nodes in parts:
                n = len("".join(text.split()))
                total += n
                for node in nodes:
                    size[node] += n
        large = [node for node in self.articles if 4 * size[node] >= total > 0]
        core = max(large, key=lambda node: (self.articles[node] == "article", size[node]), default=None)
        shared: dict[int, int] = defaultdict(int)
        around: set[int] = set()
        for _, _, parts in self.found:
            for text, nodes in parts:
                if core is None or core in nodes:
                    around.update(nodes[: nodes.index(core)] if core else ())
                    for node in nodes:
                        shared[node] += len("".join(text.split()))
        most = size[core] if core else total
        hidden = {node for node in self.notices if node not in around and 2 * shared[node] <= most}
        blocks = []
        for path, above, parts in self.found:
            text = " ".join("".join(text for text, nodes in parts if hidden.isdisjoint(nodes)).split())
            if text:
                blocks.append((path, above, text))
        return blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag in ("p", "li") and self.stack:
            self.close_open(tag)
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "role") or k == "id" and tag not in TITLED)
        title = dict(attrs).get("id") or "" if tag in TITLED else ""
        in_article = any(e[0] in ("article", "main") for e in self.stack)
        hidden = tag in OUTSIDE or (tag == "header" and not in_article)
        self.count += 1
        if tag in ("article", "main"):
            self.articles[self.count] = tag
        elif tag == "form" or tag not in ("html", "body") and (NOTICE.search(marks) or TITLED_NOTICE.search(title)):
            self.notices.add(self.count)
        self.stack.append((tag, self.count, hidden or bool(self.stack and self.stack[-1][2])))

    def close_open(self, tag: str) -> None:
        """End an open paragraph or list item that a new one ends implicitly."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.parts.append((data, tuple(e[1] for e in self.stack)))


def main_text(html: str | None) -> str:
    """Text of the page's content nodes, blocks joined by one space; empty when there are none.

    For each tag path, text length and punctuation per node are summed, smoothed over neighbouring blocks and
    multiplied.  Blocks that reach the mean score are content; the article is the smallest element that holds them
    all, and all its blocks are returned, short ones too.
    """
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = page.blocks()
    if not blocks:
        return ""
    length: dict[str, int] = defaultdict(int)
    marks: dict[str, int] = defaultdict(int)
    nodes: dict[str, int] = defaultdict(int)
    for path, _, text in blocks:
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        nodes[path] += 1
    raw = [math.log1p(length[p] / nodes[p]) * (1 + marks[p] / nodes[p]) for p, _, _ in blocks]
    smooth = [sum(raw[max(0, i - 1) : i + 2]) / len(raw[max(0, i - 1) : i + 2]) for i in range(len(raw))]
    fused = [r * s for r, s in zip(raw, smooth)]
    bar = sum(fused) / len(fused)
    content = [block for score, block in zip(fused, blocks) if score >= bar * (1 - 1e-9)]
    return " ".join(text for _, _, text in article_blocks(blocks, content))


def article_blocks(blocks: list[Block], content: list[Block]) -> list[Block]:
    """Those of ``blocks`` that belong to the article of the ``content`` blocks.

    Content outside every article and main element counts only if it is most of the content.  The article is the
    smallest element that holds all content, or the article or main element around it.  If that is the whole page,
    sections with neither content nor a heading are left out.
    """
    marked = [block for block in content if {"article", "main"} & set(block[0].split("/"))]
    if 2 * sum(len(text) for _, _, text in marked) > sum(len(text) for _, _, text in content):
        content = marked
    path, above, _ = content[0]
    tags = path.split("/") if path else []
    depth = next((i for i, nodes in enumerate(zip(*(nodes for _, nodes, _ in content))) if len(set(nodes)) > 1), min(len(nodes) for _, nodes, _ in content))
    while depth and tags[depth - 1] not in HOLDERS:
        depth -= 1
    depth = next((tags.index(tag, 0, depth) + 1 for tag in ("article", "main") if tag in tags[:depth]), depth)
    inside = [block for block in blocks if block[1][:depth] == above[:depth]]
    if depth and tags[depth - 1] not in ("html", "body"):
        return inside
    full = {nodes[depth] for _, nodes, _ in content if len(nodes) > depth}
    full |= {nodes[depth] for path, nodes, _ in inside if len(nodes) > depth and re.search(r"/h[1-6](/|$)", "/" + path)}
    return [b for b in inside if len(b[1]) == depth or b[1][depth] in full or b[0].split("/")[depth] not in HOLDERS]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(h) for h in batch.html]
        yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts, "n_chars": [len(t) for t in texts]})


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, the main ``text`` and its ``n_chars``; NULL html gives empty text."""
    return pages.select("page_id", "url", "html").mapInPandas(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of ``folder``."""
    return extract_pages(load(spark, folder, "pages"))
