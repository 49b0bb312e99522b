"""Brute-force HTML walkers built on the standard library's HTMLParser, for tests."""

from __future__ import annotations

import re
from html.parser import HTMLParser


def _clean(html):
    html = re.sub(r"(?s)<!--.*?-->", "", html)
    return re.sub(r"(?is)<script\b[^>]*>.*?</script\s*>", "", html)


class _Tables(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = []  # list of rows; row = list of cells (href or text)
        self.in_table = 0
        self.row = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.in_table += 1
            self.tables.append([])
        elif not self.in_table:
            return
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            self.cell = {"tag": tag, "text": [], "href": None}
        elif tag == "a" and self.cell is not None and self.cell["href"] is None:
            for k, v in attrs:
                if k == "href":
                    self.cell["href"] = v if v is not None else ""
                    break

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table" and self.in_table:
            self._close_row()
            self.in_table -= 1

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"].append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(self.cell)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.tables:
            self.tables[-1].append(self.row)
        self.row = None


def table_rows(html):
    """Data rows of the second table: list of (cell values, td count)."""
    p = _Tables()
    p.feed(_clean(html))
    p.close()
    if len(p.tables) < 2:
        return []
    out = []
    for row in p.tables[1]:
        tds = [c for c in row if c["tag"] == "td"]
        if not tds:
            continue
        vals = [c["href"] if c["href"] is not None else "".join(c["text"]).strip() for c in tds]
        out.append((vals, len(tds)))
    return out


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    if v is not None and v.strip():
                        self.hrefs.append(v.strip())
                    break


def anchors(html):
    p = _Anchors()
    p.feed(_clean(html))
    p.close()
    return p.hrefs
