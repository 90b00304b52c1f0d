"""Render the visible text of web pages as it is laid out."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import replace_columns

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_SHOWN = frozenset("head title script style template noscript iframe object datalist annotation annotation-xml mphantom".split())
#: Not shown where they stand in a drawing.
NOT_DRAWN = frozenset("desc metadata defs symbol".split())
#: The parts of fractions and matrix rows stand apart.
APART = frozenset("mfrac mtr".split())
#: Any other element, and any text, ends an open head.
IN_HEAD = frozenset("title meta link style script base noscript template basefont bgsound noframes".split())
#: Elements that begin and end a line, by the line feeds around them.
BREAKS = dict.fromkeys("address article aside body div dd dt fieldset figcaption figure footer form header hgroup html legend li main nav option section summary details center tr caption".split(), 1)
BREAKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl menu table blockquote pre hr".split(), 2)
#: Labels of drawings and rows of matrices have lines too, within a paragraph.
BREAKS |= {"text": 1, "mtr": 1}
#: An opening tag ends these open elements, unless one of the second set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **{t: ({"tr", "td", "th", "caption", "thead", "tbody", "tfoot"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
BOXES = frozenset(["li", "td", "th", "caption", "table"])
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
WIDEST = 60
#: Elements below this depth become siblings, as in browsers; that keeps time in step with the length of a page.
DEEPEST = 512
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")


class _Box:
    """What lies in a list item, a table cell or a table: texts and the breaks between them."""

    def __init__(self, tag: str = ""):
        self.tag = tag
        self.parts: list[str] = []
        self.rows: list[list[str]] = []
        self.gap, self.space = 0, False
        self.across, self.down = 1, 1  # columns and rows that a cell takes
        self.taken: dict[int, int] = {}  # by column of a table: the last row that a cell from above reaches

    def text(self, data: str, as_is: bool = False) -> None:
        words = data if as_is else " ".join(data.split())
        if words:
            if self.parts and self.gap:
                self.parts.append("\n" * self.gap)
            elif self.parts and not as_is and (self.space or data[0].isspace()):
                self.parts.append(" ")
            self.parts.append(words)
            self.gap = 0
        self.space = not as_is and (data[-1:].isspace() or not words and self.space)

    def line(self, feeds: int) -> None:
        self.gap = max(self.gap, feeds)

    def shown(self) -> str:
        return "".join(self.parts)


class _Page(HTMLParser):
    """Builds the path of open elements, ending those that a tag implies, and lays out each box
    when it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # tag, hidden with all that it holds
        self.count = Counter()  # open elements by tag, so that the path is searched only for what it holds
        self.boxes = [_Box()]
        self.lists: list[list] = []
        self.pre = 0
        self.formula = 0  # line feeds around the open formula

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        ends, within = ENDS.get(tag, ({"p"} if BREAKS.get(tag) and tag not in ("option", "tr", "text", "mtr") else (), BOXES))
        if any(self.count[t] for t in ends):
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in within and self.open[at][0] not in ends:
                    break
                if self.open[at][0] in ends:
                    self._close(at)
                    if tag not in ("tr", "thead", "tbody", "tfoot"):
                        break
        given = dict(attrs)
        hidden = bool(self.open and self.open[-1][1]) or tag in NEVER_SHOWN and not (tag == "head" and "body" in [t for t, _ in self.open[:3]])
        hidden = hidden or tag in NOT_DRAWN and self.count["svg"] > 0
        hidden = hidden or "hidden" in given or bool(HIDDEN.search(given.get("style") or ""))
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                box = self.boxes[-1]
                box.line(min(box.gap + 1, 2) if tag == "br" else 2)
            return
        if tag == "body":  # ends a head that was left open
            if self.count.pop("head", 0):
                self.open = [x for x in self.open if x[0] != "head"]
            hidden = "hidden" in given or bool(HIDDEN.search(given.get("style") or ""))
        apart = tag in APART or tag == "tspan" and "x" in given or bool(self.open) and self.open[-1][0] in APART
        if len(self.open) >= DEEPEST:
            self._close(len(self.open) - 1)
        self.open.append((tag, hidden))
        self.count[tag] += 1
        if hidden:
            return
        if tag == "math":
            self.formula = int(given.get("display") == "block")
        self.boxes[-1].line(self.formula if tag == "math" else BREAKS.get(tag, 0))
        self.boxes[-1].space |= apart
        self.pre += tag == "pre"
        if tag in ("ul", "ol", "menu"):
            start = given.get("start") or "1"
            self.lists.append([tag == "ol", int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1])
        if tag == "tr" and self.boxes[-1].tag == "table":
            self.boxes[-1].rows.append([])
        if tag in ("thead", "tbody", "tfoot"):
            self.boxes[-1].taken.clear()
        if tag in BOXES:
            self.boxes.append(_Box(tag))
            self.boxes[-1].across = min(_span(given.get("colspan")) or 1, 1000)
            self.boxes[-1].down = _span(given.get("rowspan")) or 65_534  # 0: all rows that follow

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
        if not self.count[tag]:
            return None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._close(at)
            if self.open[at][0] in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return None

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not (self.open and self.open[-1][1]):
            self.boxes[-1].text(data, self.pre > 0)

    def _close(self, at: int) -> None:
        """Close the open elements from number ``at`` on, innermost first."""
        while len(self.open) > at:
            tag, hidden = self.open.pop()
            self.count[tag] -= 1
            if hidden:
                continue
            self.pre -= tag == "pre"
            if tag in BOXES:
                self._lay_out(tag, self.boxes.pop(), self.boxes[-1])
            if tag in ("ul", "ol", "menu"):
                self.lists.pop()
            self.boxes[-1].line(self.formula if tag == "math" else BREAKS.get(tag, 0))
            self.boxes[-1].space |= tag in APART

    def _lay_out(self, tag: str, box: _Box, outer: _Box) -> None:
        text = box.shown()
        if tag == "li":
            mark = "- "
            if self.lists and self.lists[-1][0]:
                mark = f"{self.lists[-1][1]}. "
                self.lists[-1][1] += 1
            text = mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(mark), text) if text else ""
        elif tag in ("td", "th") and outer.tag == "table":
            if not outer.rows:
                outer.rows.append([])
            row, number = outer.rows[-1], len(outer.rows) - 1
            while outer.taken.get(len(row), -1) >= number:
                row.append("")
            if box.down > 1:
                outer.taken |= dict.fromkeys(range(len(row), len(row) + box.across), number + box.down - 1)
            row += [text, *[""] * (box.across - 1)]
            return
        elif tag == "table":
            text = "\n".join(filter(None, [text, _table(box.rows)]))
        if text:
            outer.line(1)
            outer.text(text, as_is=True)
            outer.line(1)


def _span(value: str | None) -> int:
    return int(value) if re.fullmatch(r"\d{1,9}", value or "") else 1


def _table(rows: list[list[str]]) -> str:
    """Rows with their cells side by side, every column as wide as its widest cell (of up to
    ``WIDEST`` characters; longer ones stick out)."""
    rows = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    wide: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            wide[i] = max(wide.get(i, 0), min(WIDEST, max(map(len, cell))))
    out = []
    for row in rows:
        for n in range(max(map(len, row))):
            cells = [(cell[n] if n < len(cell) else "").ljust(wide[i]) for i, cell in enumerate(row)]
            out.append(" | ".join(cells).rstrip())
    return "\n".join(out)


def visible_text(html: str | None) -> str:
    """The text a reader of the page sees, with its paragraphs, lists and tables."""
    html = html or ""
    last = UNFINISHED.search(html, html.rfind(">") + 1)
    page = _Page()
    page.feed(html[: last.start()] if last else html)  # a tag that never ends is no text
    page.close()
    page._close(0)
    return page.boxes[0].shown()


def _render(pages: pd.Series) -> pd.Series:
    return pd.Series([visible_text(p) for p in pages], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of column ``html``, in place of it.

    Missing end tags are implied as browsers do. Scripts, styles and elements hidden by
    attribute or inline style are left out; formulas and the labels of drawings are text. Blocks stand on lines of their own, paragraphs
    a blank line apart; list items are marked and indented; table cells are aligned.
    Time grows with the length of a page: elements more than 512 deep count as siblings.
    Null or empty pages have empty text, repeated rows stay repeated. An input column ``text`` is replaced.
    """
    render = F.pandas_udf(_render, "string")
    rows = pages.select(F.struct("*").alias("row")).select(
        F.struct(*[F.col("row").getField(c).alias(c) for c in pages.columns if c != "html"], F.lit(0).alias("_")).alias("row"),
        render("row.html").alias("text"),
    )
    return replace_columns(rows, "row", {"text": F.col("text")}).drop("_")
