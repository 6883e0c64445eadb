"""The visible text of web pages, laid out roughly as a browser shows it.

A small tree builder reads the tags, supplies the ends that HTML lets authors leave out, and drops what is not
shown. Rendering keeps blocks on lines of their own, a blank line around paragraphs, marks before list items, line
breaks, preformatted text, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote opens a value only right behind the name and the equals sign; anywhere else it is an ordinary character.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]+|[^\s/>][^\s/>=]*(?:\s*=\s*"
                  r"(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$)|[^\s>\"'][^\s>]*)?)?)*+)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]*)))?")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\s*(?:!\s*important\s*)?(?:;|$)", re.I)
_NUMBER = re.compile(r"\s*([+-]?\d+)")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup; none of it is shown but that of textarea and title.
RAW = frozenset("script style textarea title noframes iframe xmp".split())
UNSEEN = frozenset("script style title noframes iframe head template noscript datalist object audio video canvas svg select".split())
#: Blocks with a blank line around them, and those that only start a line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset("address article aside body center dd details dialog div dt fieldset figcaption footer form header "
                            "hgroup hr html legend li main nav option search section summary tr caption tbody thead tfoot".split())
#: A start tag ends these open elements, looking no further out than the given limits.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "caption", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, {"html"}),
} | {tag: ({"p"}, {"td", "th", "li", "button", "div", "table"}) for tag in SPACED | {
    "address", "article", "aside", "div", "details", "footer", "form", "header", "hr", "main", "nav", "section"}}


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def attributes(tag: str) -> dict[str, str]:
    """Names, in lower case, and values of what stands in a tag behind its name. Of repeated names the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def parse(page: str) -> Node:
    """The tree of a page. Missing end tags are supplied, unmatched ones ignored; anything unclosed ends with the page."""
    root = Node("html")
    stack, at = [root], 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            stack[-1].children.append(page[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                del stack[depth:]
            continue
        ends, limits = ENDS.get(name, ((), ()))
        outermost = None
        for i in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[i].tag in limits:
                break
            if stack[i].tag in ends:
                outermost = i
        if outermost:
            del stack[outermost:]
        node = Node(name, tag[3])
        stack[-1].children.append(node)
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>]|$)[^>]*>?", re.I).search(page, at)
            node.children.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif name not in VOID and not (tag[3].endswith("/") and name in ("path", "circle", "rect")):
            stack.append(node)
    stack[-1].children.append(page[at:])
    return root


class _Page:
    """Lines under construction: ``gap`` blank lines are due before the next text."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", 0

    def text(self, words: str) -> None:
        words = _SPACE.sub(" ", words)
        if not self.line or self.line[-1] in " \n":
            words = words.lstrip(" ")
        if words:
            if not self.line and self.lines and self.gap:
                self.lines.append("")
            self.gap = 0
            self.line += words

    def end_line(self, gap: int = 0) -> None:
        if self.line:
            self.lines.append(self.line.rstrip(" "))
            self.line = ""
        self.gap = max(self.gap, gap)

    def block(self, lines: list[str], first: str = "", others: str = "", gap: int = 0) -> None:
        """Finished lines of an inner block, with what goes before the first and the others."""
        self.end_line(gap)
        if lines:
            if self.lines and self.gap:
                self.lines.append("")
            self.lines += [((others if i else first) + line).rstrip(" ") for i, line in enumerate(lines)]
            self.gap = gap


def _shown(node: Node) -> bool:
    if node.tag in UNSEEN:
        return False
    if not node.attributes:
        return True
    own = attributes(node.attributes)
    return not ("hidden" in own or _UNSEEN_STYLE.search(own.get("style", ""))
                or node.tag == "input" and own.get("type", "").lower() == "hidden")


def _lines(node: Node) -> list[str]:
    """The lines of a block, without blank ones around it."""
    page = _Page()
    # an explicit stack: pages may nest deeper than Python's recursion goes
    work: list[tuple[Node | str | None, int]] = [(child, 0) for child in reversed(node.children)]
    while work:
        item, gap = work.pop()
        if item is None:
            page.end_line(gap)
        elif isinstance(item, str):
            page.text(html.unescape(item))
        elif not _shown(item):
            continue
        elif item.tag == "br":
            if page.line:
                page.end_line()
            else:
                page.gap = 1
        elif item.tag == "hr":
            page.end_line(1)
        elif item.tag == "pre":
            page.block(_plain(item).strip("\n").split("\n"), gap=1)
        elif item.tag == "table":
            page.block(_table(item), gap=1)
        elif item.tag in ("ul", "ol", "menu"):
            page.block(_list(item), gap=1)
        else:
            gap = 1 if item.tag in SPACED else 0
            if item.tag in BLOCKS:
                page.end_line(gap)
                work.append((None, gap))
            work += [(child, 0) for child in reversed(item.children)]
    page.end_line()
    return page.lines


def _plain(node: Node) -> str:
    """Text as it stands, for preformatted blocks."""
    parts, work = [], list(reversed(node.children))
    while work:
        item = work.pop()
        if isinstance(item, str):
            parts.append(html.unescape(item))
        elif item.tag == "br":
            parts.append("\n")
        elif _shown(item):
            work += reversed(item.children)
    return "".join(parts)


def _list(node: Node) -> list[str]:
    lines: list[str] = []
    start = _NUMBER.match(attributes(node.attributes).get("start", ""))
    number = int(start[1]) if start else 1
    for child in node.children:
        inner = child if isinstance(child, Node) else Node("li")
        if isinstance(child, str):
            inner.children = [child]
        if not _shown(inner):
            continue
        own = [line for line in _lines(_wrapped(inner)) if line]
        mark = "" if inner is not child or inner.tag != "li" else f"{number}. " if node.tag == "ol" else "- "
        number += bool(mark)
        lines += [(" " * len(mark) if i else mark) + line for i, line in enumerate(own)]
    return lines


def _wrapped(node: Node) -> Node:
    """A node whose only child is ``node``, unless it is a list item, which stands for its own content."""
    if node.tag == "li":
        return node
    outer = Node("div")
    outer.children = [node]
    return outer


def _table(node: Node) -> list[str]:
    """One line per row with cells padded to columns; text of a row beside its cells and of captions gets own lines."""
    rows: list[list[str] | str] = []
    work = list(reversed(node.children))
    while work:
        item = work.pop()
        if isinstance(item, Node) and not _shown(item):
            continue
        if isinstance(item, Node) and item.tag in ("tbody", "thead", "tfoot"):
            work += reversed(item.children)
        elif isinstance(item, Node) and item.tag in ("tr", "td", "th"):
            cells = item.children if item.tag == "tr" else [item]
            own = [c for c in cells if isinstance(c, Node) and c.tag in ("td", "th") and _shown(c)]
            rest = Node("div")
            rest.children = [c for c in cells if isinstance(c, str) or c.tag not in ("td", "th")]
            rows += _lines(rest)
            if own:
                rows.append([" ".join(filter(None, _lines(c))) for c in own])
        else:
            outer = Node("div")
            outer.children = [item]
            rows += _lines(outer)
    widths: list[int] = []
    for row in rows:
        if isinstance(row, list):
            widths += [0] * (len(row) - len(widths))
            widths = [max(w, len(row[i])) if i < len(row) else w for i, w in enumerate(widths)]
    lines = [row if isinstance(row, str) else " | ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip(" ") for row in rows]
    return [line for line in lines if line.strip(" |")]


def render(page: str | None) -> str:
    """The visible text of a page. A null or empty page gives the empty text; text without tags is one paragraph.

    Lists and tables nested deeper than Python's recursion allows fall back to the page's text without layout.
    """
    tree = parse(page or "")
    try:
        return "\n".join(_lines(tree))
    except RecursionError:
        return _SPACE.sub(" ", re.sub(r"\s+", " ", _plain(tree))).strip()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the visible ``text`` of every row of ``pages``; nulls in id and url stay null."""

    @F.pandas_udf("string")
    def visible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(render)

    return pages.select("page_id", "url", visible(F.coalesce("html", F.lit(""))).alias("text"))
