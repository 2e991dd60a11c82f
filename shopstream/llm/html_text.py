"""Text of web pages as a reader sees it, with its layout.

A tree builder reads the tags, closes elements whose end tags are left out, and leaves out
what a browser doesn't show. When an element ends, its content is laid out and handed to its
parent, so depth costs no recursion: paragraphs are set apart by blank lines, list items have
a dash or their number and hang below it, table cells stand in aligned columns, and
preformatted text keeps its lines.

Pages are rendered one by one without a shuffle. Tags are read in time linear in a page's length; laying out
takes the lines of a block once for every block around it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.storage import read

# Quotes count only where a value begins. A tag that is never closed takes the rest of the page, as in browsers.
VALUE = r"""=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))?+"""
TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|{VALUE.replace("([", "(?:[")})*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(rf"""([^\s=/>]++)(?:\s*+{VALUE})?+""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
MOST_COLUMNS = 1000  # that a cell spans, and that are kept free below one
BREAK = "\0"  # a forced new line within running text

BUTTONS = frozenset("submit reset button".split())  # inputs that show their value
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())  # hold no tags
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas datalist".split())
UNSEEN_IN_GRAPHICS = frozenset("desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())  # in svg and math
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())  # anything else ends an open head
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())  # with a blank line before and after
BLOCKS = APART | frozenset("html body address article aside center dd details dialog dir div dt fieldset figcaption footer form header hgroup legend li main menu nav search section summary tr td th caption thead tbody tfoot".split())

# An element's start closes the nearest open one of the first set, if none of the second is nearer.
CELLS, ROW_GROUPS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
IMPLIED_ENDS = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "table"))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl", "table")))),
    **dict.fromkeys(("td", "th"), (CELLS, frozenset(("tr", "table")))),
    "tr": (frozenset(("tr",)) | CELLS | {"caption"}, frozenset(("table",))),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"tr", "caption"}, frozenset(("table",)))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "body": (frozenset(("head",)), frozenset()),
}
# The start of a part of a table ends all that is open within the nearest of these, and goes there.
PLACES = {
    **dict.fromkeys(CELLS, ROW_GROUPS | {"tr", "table", "template"}),
    "tr": ROW_GROUPS | {"table", "template"},
    **dict.fromkeys(ROW_GROUPS | {"caption"}, frozenset(("table", "template"))),
}
# An end tag has no effect on what is open outside of the nearest of these.
LIMITS = dict.fromkeys(PLACES, frozenset(("table", "template"))) | {"table": frozenset(("template",))} | dict.fromkeys(UNSEEN, frozenset())
OTHER_LIMITS = CELLS | {"table", "caption", "template"}
CLOSED_P = (frozenset(("p",)), frozenset(("td", "th", "table", "button", "caption")))


class Element:
    """An open element. ``parts`` are strings of running text, and finished blocks: (lines, apart) or, in tables, lists of cells."""

    __slots__ = ("tag", "attributes", "unseen", "hidden", "kept", "parts", "count")

    def __init__(self, tag: str, attributes: dict[str, str], parent: Element | None):
        self.tag, self.attributes = tag, attributes
        style = attributes.get("style", "")
        self.unseen = tag in UNSEEN or "hidden" in attributes or bool(NO_DISPLAY.search(style)) or (parent is not None and parent.unseen)
        # What is made invisible keeps its place, and elements within it can be visible again.
        visibility = VISIBILITY.search(style)
        self.hidden = visibility[1].lower() != "visible" if visibility else parent is not None and parent.hidden
        self.kept = tag in ("pre", "textarea") or (parent is not None and parent.kept)
        self.parts: list = []
        self.count = number(attributes.get("start"), 1) if tag == "ol" else 0


def attributes_of(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(text) if text.strip(" /") else ():
        found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    return found


def number(text: str | None, default: int) -> int:
    return int(text) if text and re.fullmatch(r"\s*-?[0-9]{1,9}\s*", text) else default


def laid_out(parts: list) -> list[str]:
    """Lines of an element's content."""
    lines: list[str] = []
    running: list[str] = []
    gap = False  # the last block wants a blank line after it

    def end_running() -> None:
        nonlocal gap
        found = [line.strip(" ") for line in BLANKS.sub(" ", "".join(running)).split(BREAK)] if running else []
        running.clear()
        while found and not found[-1]:
            found.pop()
        if found and any(found):
            if gap and lines:
                lines.append("")
            lines.extend(found)
            gap = False

    for part in parts:
        if isinstance(part, str):
            running.append(part)
            continue
        end_running()
        block, apart = part if isinstance(part, tuple) else (table_lines([part]), False)
        if block:
            if lines and (gap or apart):
                lines.append("")
            lines.extend(block)
            gap = apart
    end_running()
    return lines


def placed(rows: list[list[tuple[list[str], int, int]]]) -> list[list[tuple[list[str], int]]]:
    """Rows of cells (lines, columns spanned, rows spanned), with empty cells where one from above reaches down."""
    out = []
    taken: dict[int, int] = {}  # column: first row that is free again
    for n, row in enumerate(rows):
        cells: list[tuple[list[str], int]] = []
        column = 0
        for lines, span, down in row:
            while taken.get(column, 0) > n:
                cells.append(([], 1))
                column += 1
            cells.append((lines, span))
            if down > 1:
                taken |= dict.fromkeys(range(column, min(column + span, MOST_COLUMNS)), n + down)
            column += span
        out.append(cells)
    return out


def table_lines(spanning: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Rows of cells (lines, columns spanned, rows spanned) in aligned columns, two spaces apart."""
    rows = placed(spanning)
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), max(map(len, lines), default=0))
            column += span
    out = []
    for row in rows:
        for n in range(max((len(lines) for lines, _ in row), default=0)):
            line, column, edge = "", 0, 0
            for lines, span in row:
                line = line.ljust(edge) + (lines[n] if n < len(lines) else "")
                edge = max(edge + sum(widths.get(c, 0) + 2 for c in range(column, column + span)), edge)
                if len(line) >= edge:
                    line += "  "
                column += span
            out.append(line.rstrip())
    return out


def ended(element: Element, parent: Element) -> None:
    """Hand an element's content to its parent."""
    tag, parts = element.tag, element.parts
    if element.unseen:
        return
    if tag == "tr":
        parent.parts.extend(part for part in parts if not isinstance(part, list))  # goes in front of the table
        parent.parts.append([cell for part in parts if isinstance(part, list) for cell in part])
    elif tag in CELLS:
        parent.parts.append([(laid_out(parts), *(min(MOST_COLUMNS, max(1, number(element.attributes.get(a), 1))) for a in ("colspan", "rowspan")))])
    elif tag in ROW_GROUPS:
        parent.parts.extend(parts)
    elif tag == "table":
        rows: list[list] = []
        others = []
        for part in parts:
            (rows if isinstance(part, list) else others).append(part)
        parent.parts.append((laid_out(others) + table_lines(rows), True))
    elif tag == "pre":
        text = "".join(p if isinstance(p, str) else "\n".join(laid_out([p])) for p in parts).replace(BREAK, "\n")
        parent.parts.append((text.removeprefix("\n").rstrip().split("\n") if text.strip() else [], True))
    elif tag == "li":
        lines = laid_out(parts)
        mark = "- "
        if parent.tag == "ol":
            mark = f"{number(element.attributes.get('value'), parent.count)}. "
            parent.count = number(element.attributes.get("value"), parent.count) + 1
        parent.parts.append(([(mark if n == 0 else " " * len(mark) if line else "") + line for n, line in enumerate(lines)], False))
    elif tag in ("blockquote", "dd"):
        parent.parts.append(([line and f"    {line}" for line in laid_out(parts)], tag in APART))
    elif tag in BLOCKS:
        parent.parts.append((laid_out(parts), tag in APART and not (tag in ("ul", "ol") and parent.tag == "li")))
    elif tag in ("text", "option"):  # labels in a drawing, choices in a list
        parent.parts.extend([" ", *parts, " "])
    else:
        parent.parts.extend(parts)


def text_of(html: str) -> str:
    """The visible text of a page."""
    root = Element("", {}, None)
    stack = [root]
    opened: defaultdict[str, list[int]] = defaultdict(list)  # where elements of a tag are in the stack

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            opened[element.tag].pop()
            ended(element, stack[-1])

    def nearest(tags: frozenset[str]) -> int:
        return max((opened[t][-1] for t in tags if opened[t]), default=0)

    def close_nearest(tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the outermost element of ``tags`` that is open within the nearest of ``within``."""
        limit = nearest(within)
        found = [opened[t][n] for t in tags if (n := bisect_right(opened[t], limit)) < len(opened[t])]
        if found:
            close_to(min(found))

    def add_text(start: int, end: int) -> None:
        if stack[-1].tag == "head" and html[start:end].strip(" \t\n\r\f"):
            close_to(len(stack) - 1)
        top = stack[-1]
        if start < end and not (top.unseen or top.hidden):
            text = html[start:end].replace(BREAK, "")
            text = unescape(text) if "&" in text else text
            top.parts.append(text.replace("\r\n", "\n").replace("\n", BREAK).replace("\t", "    ") if top.kept and top.tag != "pre" else text)

    at = 0
    while found := TAG.search(html, at):
        add_text(at, found.start())
        at = found.end()
        ends, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if ends:
            if tag == "br":
                stack[-1].parts.append(BREAK)
            elif opened[tag] and opened[tag][-1] > nearest(LIMITS.get(tag, OTHER_LIMITS) - {tag}):
                close_to(opened[tag][-1])
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close_to(len(stack) - 1)
        if tag in IMPLIED_ENDS:
            close_nearest(*IMPLIED_ENDS[tag])
        if tag in PLACES and (depth := nearest(PLACES[tag])):
            close_to(depth + 1)
        if tag in BLOCKS or tag == "hr":
            close_nearest(*CLOSED_P)
        if tag in VOID:
            if tag == "br":
                stack[-1].parts.append(BREAK)
            elif tag == "hr":
                stack[-1].parts.append(([], False))
            elif tag == "input" and (own := attributes_of(attributes)).get("type", "").lower() in BUTTONS:
                button = Element(tag, own, stack[-1])
                if not (button.unseen or button.hidden):
                    stack[-1].parts.append(f" {unescape(own.get('value', ''))} ")
            continue
        own = attributes_of(attributes)
        in_graphics = opened["svg"] or opened["math"]
        if in_graphics and attributes.endswith("/"):
            continue
        opened[tag].append(len(stack))
        stack.append(Element(tag, own, stack[-1]))
        if in_graphics and tag in UNSEEN_IN_GRAPHICS:
            stack[-1].unseen = True
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            stop = end.start() if end else len(html)
            add_text(at, stop)
            at = stop
    add_text(at, len(html))
    close_to(1)
    return "\n".join(laid_out(root.parts))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, text) of every row of ``pages`` (page_id, html). A null page has a null text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if (html := x.as_py()) is None else text_of(html) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())], names=["page_id", "text"])

    return pages.selectExpr("CAST(page_id AS LONG) AS page_id", "CAST(html AS STRING) AS html").mapInArrow(run, "page_id long, text string")


def pages_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract(read(spark, folder, "pages"))
