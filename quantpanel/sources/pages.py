"""Extraction from stored HTML pages, run in Python workers with ``mapInPandas``.

Pages are fetched once and stored as rows; extraction parses each body with
the standard-library HTML parser inside the partition that holds it.  The
parsers only walk tags and collect text; cleaning, typing and de-duplication
happen afterwards as Column expressions in the JVM.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.session import ship_package

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}

# Headline links: an <a> under a <dt> without class "photo", inside ul li dl,
# inside an element carrying both classes list_body and newsflash_body.
HEADLINE_SELECTOR = [({"tag": None, "classes": {"list_body", "newsflash_body"}}),
                     {"tag": "ul"}, {"tag": "li"}, {"tag": "dl"}, {"tag": "dt", "not_classes": {"photo"}}]


def _matches(elem, step) -> bool:
    tag, classes = elem
    if step.get("tag") and tag != step["tag"]:
        return False
    if not step.get("classes", set()) <= classes:
        return False
    return not (step.get("not_classes", set()) & classes)


def _descendant_of(stack, steps) -> bool:
    """True when ancestors in ``stack`` match ``steps`` outermost-first (descendant combinators)."""
    i = len(stack) - 1
    for step in reversed(steps):
        while i >= 0 and not _matches(stack[i], step):
            i -= 1
        if i < 0:
            return False
        i -= 1
    return True


class _TagStack(HTMLParser):
    """Tracks open elements as (tag, classes); tolerant of unclosed tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, set]] = []

    def _push(self, tag, attrs):
        classes = set()
        for k, v in attrs:
            if k == "class" and v:
                classes |= set(v.split())
        if tag not in VOID_TAGS:
            self.stack.append((tag, classes))
        return classes

    def _pop(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return i
        return None


class HeadlineParser(_TagStack):
    """Collects the full text of every link matching the headline selector, in order."""

    def __init__(self, selector=None):
        super().__init__()
        self.selector = selector or HEADLINE_SELECTOR
        self.titles: list[str] = []
        self._open: list[int] = []  # stack depths of matched <a> elements being read

    def handle_starttag(self, tag, attrs):
        if tag == "a" and not self._open and _descendant_of(self.stack, self.selector):
            self._push(tag, attrs)
            self._open.append(len(self.stack) - 1)
            self.titles.append("")
            return
        self._push(tag, attrs)

    def handle_endtag(self, tag):
        depth = self._pop(tag)
        if self._open and depth is not None and depth <= self._open[-1]:
            self._open.pop()

    def handle_data(self, data):
        if self._open and self.stack and self.stack[-1][0] not in ("script", "style"):
            self.titles[-1] += data


class StatementPageParser(_TagStack):
    """Tables (header texts and body rows of cell texts) and the corp_group1 headings."""

    def __init__(self):
        super().__init__()
        self.tables: list[dict] = []
        self.blocks: list[list[str]] = []  # h2 texts of each corp_group1
        self._outer: list[tuple] = []  # tables around the current one, each with its open section, row and cell
        self._table = None
        self._section = None
        self._row = None
        self._cell = None
        self._corp_depth = None
        self._h2 = None

    @property
    def h2_texts(self) -> list[str]:
        """Headings of the first block with two of them at least, else of the first block."""
        return next((b for b in self.blocks if len(b) >= 2), self.blocks[0] if self.blocks else [])

    def handle_starttag(self, tag, attrs):
        classes = self._push(tag, attrs)
        if tag == "div" and "corp_group1" in classes and self._corp_depth is None:
            self._corp_depth = len(self.stack) - 1
            self.blocks.append([])
        elif tag == "h2" and self._corp_depth is not None and len(self.stack) - 2 == self._corp_depth:
            self._h2 = ""
        elif tag == "table":
            self._outer.append((self._table, self._section, self._row, self._cell))
            self._section = self._row = self._cell = None
            self._table = {"header": [], "rows": []}
            self.tables.append(self._table)
        elif self._table is not None:
            if tag in ("thead", "tbody"):
                self._section = tag
            elif tag == "tr":
                self._row = []
            elif tag in ("th", "td") and self._row is not None:
                self._cell = ""

    def handle_endtag(self, tag):
        depth = self._pop(tag)
        if depth is None:
            return
        if tag == "h2" and self._h2 is not None:
            self.blocks[-1].append(self._h2)
            self._h2 = None
        elif self._corp_depth is not None and depth <= self._corp_depth:
            self._corp_depth = None
        if self._table is None:
            return
        if tag in ("th", "td") and self._cell is not None and self._row is not None:
            self._row.append(self._cell)
            self._cell = None
        elif tag == "tr" and self._row is not None:
            target = self._table["header"] if self._section == "thead" else self._table["rows"]
            if self._section == "thead":
                target.extend(self._row)
            else:
                target.append(self._row)
            self._row = None
        elif tag in ("thead", "tbody"):
            self._section = None
        elif tag == "table":
            self._table, self._section, self._row, self._cell = self._outer.pop()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell += data
        if self._h2 is not None:
            self._h2 += data


def _parse(parser, body):
    try:
        parser.feed(body or "")
        parser.close()
    except Exception:  # a malformed page yields what was read before the fault
        pass
    return parser


HEADLINE_SCHEMA = "request_id bigint, field_id int, date string, page int, pos int, title string"


def extract_headlines(pages: DataFrame) -> DataFrame:
    """Link texts of the headline list of each page, in document order (pos from 1).

    Text is the element's full text with entities decoded and white space
    kept exactly; script text and image alt text never count.
    """
    def run(batches):
        for pdf in batches:
            out = []
            for rid, fid, date, page, body in zip(pdf.request_id, pdf.field_id, pdf.date, pdf.page, pdf.body):
                titles = _parse(HeadlineParser(), body).titles
                out.extend((rid, fid, date, page, i + 1, t) for i, t in enumerate(titles))
            yield pd.DataFrame(out, columns=["request_id", "field_id", "date", "page", "pos", "title"])

    ship_package(pages.sparkSession)
    return pages.select("request_id", "field_id", "date", "page", "body").mapInPandas(run, HEADLINE_SCHEMA)


STATEMENT_PARSE_SCHEMA = ("request_id bigint, code string, fetched_at timestamp, status int, n_tables int, n_h2 int, fiscal_text string, "
                          "cells array<struct<table_no:int, row_no:int, col_no:int, account:string, "
                          "header:string, cell:string>>")


def parse_statement_pages(pages: DataFrame, n_tables: int = 6) -> DataFrame:
    """One row per page: table and heading counts, fiscal text, and the cells of tables 0..n-1.

    A page that wasn't fetched with status 200 counts as empty.
    """
    def run(batches):
        for pdf in batches:
            rows = []
            for rid, code, at, status, body in zip(pdf.request_id, pdf.code, pdf.fetched_at, pdf.status, pdf.body):
                p = _parse(StatementPageParser(), body if status == 200 else "")
                cells = []
                for t_no, table in enumerate(p.tables[:n_tables]):
                    header = [h.strip() for h in table["header"]]
                    for r_no, row in enumerate(table["rows"]):
                        if not row:
                            continue
                        account = row[0].strip()
                        for c_no in range(1, len(row)):
                            head = header[c_no] if c_no < len(header) else None
                            cells.append({"table_no": t_no, "row_no": r_no, "col_no": c_no, "account": account,
                                      "header": head, "cell": row[c_no].strip()})
                fiscal = p.h2_texts[1].strip() if len(p.h2_texts) > 1 else None
                rows.append((rid, code, at, status, len(p.tables), len(p.h2_texts), fiscal, cells))
            yield pd.DataFrame(rows, columns=["request_id", "code", "fetched_at", "status", "n_tables", "n_h2",
                                              "fiscal_text", "cells"])

    ship_package(pages.sparkSession)
    return pages.select("request_id", "code", "fetched_at", "status", "body").mapInPandas(run, STATEMENT_PARSE_SCHEMA)


def statement_cells(parsed: DataFrame, *carry: str) -> DataFrame:
    """One row per body cell outside column 0, with the number it holds (commas dropped) and the page's ``carry`` columns."""
    from quantpanel.functions.numeric import parse_number
    return (parsed.select("request_id", "code", *carry, F.inline("cells"))
            .withColumn("value", parse_number("cell")))
