"""First-table extraction from landed HTML pages.

Pages are parsed in ``mapInPandas`` with the standard library's tolerant
``html.parser`` (Spark's ``xpath`` needs well-formed XML, which web pages are
not).  Each page is parsed inside the task holding its row, so the work
spreads with the number of pages and nothing passes through the driver.  The
parser emits the cells in long form; turning them into member rows is done
with Spark expressions.

Cell text is the visible text: tags dropped, character references decoded,
white-space runs (newlines included) collapsed to one space and trimmed.
Footnote marks such as ``[3]`` are visible text and are kept.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

CELL_SCHEMA = ("page_id bigint, row_no int, column_no int, header string, cell string, "
               "table_closed boolean")
_SPACE = re.compile(r"\s+")
_INVISIBLE = {"script", "style"}


class FirstTableParser(HTMLParser):
    """Collects the rows of the first ``<table>`` of a document.

    A row counts once its ``</tr>`` is seen, or once the next row or the end
    of the table starts; a row cut off by the end of the document is not
    complete and is dropped.  ``closed`` tells whether ``</table>`` was seen.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.closed = False
        self._depth = 0          # nesting depth inside the first table
        self._done = False
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._hidden = 0

    def _finish_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append(_SPACE.sub(" ", "".join(self._cell)).strip())
        self._cell = None

    def _finish_row(self):
        self._finish_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self._done:
            return
        if tag in _INVISIBLE:
            self._hidden += 1
        if tag == "table":
            self._depth += 1
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._finish_row()
            self._row = []
        elif tag in ("td", "th"):
            self._finish_cell()
            if self._row is None:
                self._row = []
            self._cell = []
        elif tag == "br" and self._cell is not None:
            self._cell.append(" ")

    def handle_endtag(self, tag):
        if self._done:
            return
        if tag in _INVISIBLE and self._hidden:
            self._hidden -= 1
        if tag == "table" and self._depth:
            self._depth -= 1
            if self._depth == 0:
                self._finish_row()
                self.closed = True
                self._done = True
            return
        if self._depth != 1:
            return
        if tag == "tr":
            self._finish_row()
        elif tag in ("td", "th"):
            self._finish_cell()
        elif tag in ("tbody", "thead", "tfoot"):
            self._finish_row()

    def handle_data(self, data):
        if self._done or self._hidden or self._depth < 1 or self._cell is None:
            return
        self._cell.append(data)


def first_table(html: str | None) -> tuple[list[list[str]], bool]:
    """Complete rows of the document's first table and whether it was closed."""
    if not html:
        return [], False
    parser = FirstTableParser()
    parser.feed(html)
    return parser.rows, parser.closed


def _parse_batches(batches):
    for pdf in batches:
        out = {"page_id": [], "row_no": [], "column_no": [], "header": [], "cell": [],
               "table_closed": []}
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            rows, closed = first_table(html)
            headers = rows[0] if rows else []
            if closed and len(rows) < 2:
                for name, value in zip(out, (page_id, 0, 0, None, None, True)):
                    out[name].append(value)
            for r, cells in enumerate(rows[1:], start=1):
                for c, text in enumerate(cells, start=1):
                    out["page_id"].append(page_id)
                    out["row_no"].append(r)
                    out["column_no"].append(c)
                    out["header"].append(headers[c - 1] if c <= len(headers) else None)
                    out["cell"].append(text)
                    out["table_closed"].append(closed)
        yield pd.DataFrame({
            "page_id": pd.Series(out["page_id"], dtype="int64"),
            "row_no": pd.Series(out["row_no"], dtype="int32"),
            "column_no": pd.Series(out["column_no"], dtype="int32"),
            "header": pd.Series(out["header"], dtype="object"),
            "cell": pd.Series(out["cell"], dtype="object"),
            "table_closed": pd.Series(out["table_closed"], dtype="bool"),
        })


def table_cells(pages: DataFrame) -> DataFrame:
    """Cells of each page's first table in long form, with header labels.

    A complete table without any row below its header gives one row numbered 0,
    without a cell, which tells it from a table that was cut off.
    """
    return pages.select("page_id", "html").mapInPandas(_parse_batches, CELL_SCHEMA)
