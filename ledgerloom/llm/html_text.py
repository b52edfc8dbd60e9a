"""Render HTML pages as plain text the way a browser lays them out.

A forgiving tree builder supplies the tags that authors may leave out and drops what is never shown; the
renderer walks the tree and keeps block spacing, list markers and aligned table cells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Only a quote right after "=" opens a quoted value; any other is an ordinary character.
QUOTED = r"=\s*+(?:\"[^\"]*+\"|'[^']*+')"
ATTRIBUTES = rf"(?:[\s/]++|(?:=[^\s/>=]*+|[^\s/>=]++)(?:\s*+(?:{QUOTED}|=\s*+(?![\"'])[^\s>]*+))?+)*+"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.S
)
SPACE = re.compile(r"[ \t\n\r\f]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
NEVER_SHOWN = frozenset("script style title template noscript iframe noembed noframes datalist object audio video canvas".split())
#: Blocks by the number of blank lines around them.
BLOCKS = dict.fromkeys(
    "address article aside body center dd details div dt fieldset figcaption figure footer form header hgroup legend li main nav option section summary "
    "caption optgroup select html".split(), 0
) | dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
#: What a start tag ends if it is still open, and where the search stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th", "caption"}, {"tr", "table"}),
    "th": ({"td", "th", "caption"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
} | dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}))
CLOSES_PARAGRAPH = frozenset(BLOCKS) - {"option", "select", "optgroup", "body", "html"}
#: Spans beyond these count as these, as in browsers.
WIDEST_SPAN, TALLEST_SPAN = 1000, 65534
#: Wider columns are not padded.
WIDEST_COLUMN = 60


class Node:
    """An element: its tag, attribute text and children (nodes and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        if self.tag in NEVER_SHOWN:
            return True
        a = self.attributes
        return ("=" in a and bool(HIDDEN_STYLE.search(a))) or ("idden" in a.lower() and bool(HIDDEN_ATTRIBUTE.search(re.sub(QUOTED, "=", a))))


class OpenElements(list):
    """The path from the root to where the next node goes, with a count of its tags."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.count = Counter()

    def push(self, node: Node) -> None:
        self.append(node)
        self.count[node.tag] += 1

    def close(self, i: int) -> None:
        self.count.subtract(node.tag for node in self[i:])
        del self[i:]


def _end(stack: OpenElements, ends: set[str], stops: set[str]) -> None:
    """Close the outermost open element of ``ends`` below the nearest of ``stops``."""
    found = None
    if not any(stack.count[tag] for tag in ends):
        return
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in stops:
            break
        if stack[i].tag in ends:
            found = i
    if found:
        stack.close(found)


def parse(page: str) -> Node:
    """Build the element tree of a page, however broken."""
    root = Node("html")
    stack, at, lower = OpenElements(root), 0, None
    while match := MARKUP.search(page, at):
        if match.start() > at:
            stack[-1].children.append(unescape(page[at : match.start()]))
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag in VOID:
                if tag == "br":
                    stack[-1].children.append(Node("br"))
                continue
            stops = set() if tag == "table" else {"table"} if tag in ENDS else {"table", "td", "th"} - {tag}
            for i in range(len(stack) - 1, 0, -1) if stack.count[tag] else ():
                if stack[i].tag == tag:
                    stack.close(i)
                    break
                if stack[i].tag in stops:
                    break
            continue
        if tag in ("html", "body", "head"):
            root.attributes += attributes if tag != "head" else ""
            continue
        if tag in ENDS:
            _end(stack, *ENDS[tag])
        if tag in CLOSES_PARAGRAPH:
            _end(stack, {"p"}, {"table", "td", "th", "li", "div", "blockquote", "section", "article"})
        if tag in ("td", "th") and next((n.tag for n in reversed(stack) if n.tag in ("tr", "table")), "") == "table":
            row = Node("tr")
            stack[-1].children.append(row)
            stack.push(row)
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            lower = lower or page.lower()
            end = lower.find(f"</{tag}", at) if len(lower) == len(page) else page.find(f"</{tag}", at)
            end = len(page) if end < 0 else end
            node.children.append(unescape(page[at:end]) if tag in ("textarea", "title") else page[at:end])
            close = page.find(">", end)
            at = len(page) if close < 0 else close + 1
        elif tag not in VOID:
            stack.push(node)
    stack[-1].children.append(unescape(page[at:]))
    return root


class Canvas:
    """Lines of text under construction, with collapsed spaces and margins."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.gap = "", 0

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if not self.line or self.line[-1] == " ":
            text = text.lstrip(" ")
        self.line += text

    def end_line(self) -> None:
        if line := self.line.rstrip(" "):
            self.add([line])
        self.line = ""

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines += lines

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


#: Drawing yields the drawing of what is inside and gets its result back, so that no page is too deep.
Drawing = Generator["Drawing", list[str] | None, list[str] | None]


def _drawn(drawing: Drawing) -> list[str]:
    """Run a drawing and all those it yields."""
    waiting, result = [drawing], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _inside(node: Node, preformatted: bool = False) -> Drawing:
    canvas = Canvas()
    for child in node.children:
        yield _draw(child, canvas, preformatted)
    canvas.end_line()
    return canvas.lines


def _number(node: Node, name: str, default: int) -> int:
    """A whole number among an element's attributes."""
    found = re.search(rf"\b{name}\s*=\s*[\"']?\s*(-?\d{{1,9}})", node.attributes, re.I)
    return int(found[1]) if found else default


def _draw_list(node: Node, canvas: Canvas) -> Drawing:
    number = _number(node, "start", 1)
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li" and not child.hidden():
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            lines = (yield _inside(child)) or [""]
            canvas.block(0)
            canvas.add([(mark + lines[0]).rstrip(), *(" " * len(mark) + line if line else "" for line in lines[1:])])
        else:
            yield _draw(child, canvas, False)


def _rows(node: Node, canvas: Canvas, rows: list[list[Node]]) -> Drawing:
    """Gather a table's rows of cells and draw all else before it."""
    for child in node.children:
        if isinstance(child, str) or child.tag not in ("tbody", "thead", "tfoot", "tr"):
            yield _draw(child, canvas, False)
        elif child.hidden():
            continue
        elif child.tag == "tr":
            rows.append([c for c in child.children if isinstance(c, Node) and c.tag in ("td", "th")])
            for other in child.children:
                if isinstance(other, str) or other.tag not in ("td", "th"):
                    yield _draw(other, canvas, False)
        else:
            yield _rows(child, canvas, rows)


def _draw_table(node: Node, canvas: Canvas) -> Drawing:
    """Draw rows of cells in aligned columns.

    A cell that spans columns starts at its first one; one that spans rows keeps its columns free below it.
    """
    rows: list[list[Node]] = []
    yield _rows(node, canvas, rows)
    canvas.end_line()
    placed: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # column -> rows below that a cell from above still covers
    widths: Counter = Counter()
    for row in rows:
        column, cells, below = 0, [], {}
        for cell in row:
            while taken.get(column):
                column += 1
            span = min(max(_number(cell, "colspan", 1), 1), WIDEST_SPAN)
            height = min(max(_number(cell, "rowspan", 1), 1), TALLEST_SPAN)
            lines = [] if cell.hidden() else (yield _inside(cell))
            cells.append((column, span, lines))
            if height > 1:
                below.update(dict.fromkeys(range(column, column + span), height - 1))
            if span == 1:
                widths[column] = max(widths[column], *map(len, lines), 0)
            column += span
        taken = {c: n - 1 for c, n in taken.items() if n > 1} | below
        placed.append(cells)
    widths = Counter({c: w for c, w in widths.items() if w <= WIDEST_COLUMN})
    for cells in placed:
        for i in range(max((len(lines) for _, _, lines in cells), default=0)):
            line, column = "", 0
            for start, span, lines in cells:
                line += "".join(" " * (widths[c] + 2) for c in range(column, start))
                width = sum(widths[c] + 2 for c in range(start, start + span)) - 2
                line += (lines[i] if i < len(lines) else "").ljust(width) + "  "
                column = start + span
            canvas.add([line.rstrip()])


def _draw(node: Node | str, canvas: Canvas, preformatted: bool) -> Drawing:
    if isinstance(node, str):
        if preformatted:
            first, *rest = node.split("\n")
            canvas.line += first
            for line in rest:
                canvas.add([canvas.line.rstrip()])
                canvas.line = line
        else:
            canvas.text(node)
        return
    if node.hidden():
        return
    tag = node.tag
    if tag == "br":
        canvas.add([canvas.line.rstrip()])
        canvas.line = ""
        return
    gap = BLOCKS.get(tag)
    if gap is not None:
        canvas.block(gap)
    if tag in ("ul", "ol", "menu"):
        yield _draw_list(node, canvas)
    elif tag == "table":
        yield _draw_table(node, canvas)
    else:
        for child in node.children:
            yield _draw(child, canvas, preformatted or tag in ("pre", "textarea"))
    if gap is not None:
        canvas.block(gap)


def page_text(page: str) -> str:
    """All visible text of a page."""
    root = parse(page)
    return "" if root.hidden() else "\n".join(_drawn(_inside(root))).strip("\n")


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``, the page's visible text.

    Every other column passes through, but for an earlier ``text_col``.  Null stays null; an empty page, or one without
    visible text, gives an empty text.  Pages that are not HTML come back as text.
    """
    pages = pages.withColumn("_html", F.col(html_col)).drop(html_col, text_col)
    others = [c for c in pages.columns if c != "_html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else page_text(html) for html in batch["_html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(texts, pa.string())], names=[*others, text_col])

    return pages.mapInArrow(run, StructType([*(pages.schema[c] for c in others), StructField(text_col, StringType())]))
