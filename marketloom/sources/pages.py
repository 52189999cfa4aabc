"""Extraction of statement cells, chart series and index constituents from
vendor HTML pages.

Pages are not valid XML, so Spark's ``xpath`` cannot read them. Each page is
parsed by the standard library's tolerant ``html.parser`` into a light
element tree. Spark spreads the pages over tasks. A page and its cells are
large, so the parser is a plain function of one page, which Spark feeds with a
hundred at a time; an Arrow batch would hold ten thousand.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
CHART_CLASS = "chart chart--h250 media--169 financial-chart"
_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self):
        for ch in self.children:
            if isinstance(ch, Node):
                yield ch
                yield from ch.iter()

    def text(self) -> str:
        parts = []
        for ch in self.children:
            parts.append(ch if isinstance(ch, str) else ch.text())
        return "".join(parts)

    def direct_text(self) -> str:
        return "".join(ch for ch in self.children if isinstance(ch, str))

    def first(self, pred):
        for n in self.iter():
            if pred(n):
                return n
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def _number(raw: str | None):
    if raw is None:
        return None
    s = raw.strip()
    return float(s) if _NUMBER.match(s) else None


def _year(text: str | None):
    if text is None:
        return None
    head = text.split("-", 1)[0].strip()
    return int(head) if head.lstrip("+-").isdigit() else None


def statement_cells(html: str) -> list[dict]:
    """Table cells and chart points of one statement page, in page order.

    kind: 'row' (a table cell; ``grey`` marks bg-grey-light rows), 'chart'
    (a chart point) or 'period' (a chart category beyond the data length).
    """
    out = []
    pos = 0
    for node in parse_html(html).iter():
        if node.tag == "tr" and "txt-s1" in node.classes():
            p = node.first(lambda n: n.tag == "p" and "c" in n.classes())
            if p is None:
                continue
            label = p.text().strip()
            grey = "bg-grey-light" in node.classes()
            for td in node.iter():
                if td.tag != "td":
                    continue
                span = td.first(lambda n: n.tag == "span" and "js-currency-type" in n.classes())
                if span is None or "data-raw" not in span.attrs or "data-date" not in span.attrs:
                    continue
                year = _year(span.attrs["data-date"])
                if year is None:
                    continue
                out.append({"kind": "row", "label": label, "year": year,
                            "value": _number(span.attrs["data-raw"]), "grey": grey, "pos": pos})
                pos += 1
        elif node.tag == "div" and node.attrs.get("class") == CHART_CLASS:
            try:
                spec = json.loads(node.attrs.get("data-fct-attr") or "")
            except ValueError:
                continue
            if not isinstance(spec, dict):
                continue
            name, cats, data = spec.get("serieName"), spec.get("categories"), spec.get("data")
            if not name or not isinstance(name, str) or not cats or not isinstance(cats, list) \
                    or not data or not isinstance(data, list):
                continue
            label = name.strip()
            for k, cat in enumerate(cats):
                year = _year(str(cat)) if cat is not None else None
                if year is None:
                    continue
                if k < len(data):
                    v = data[k]
                    value = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                    out.append({"kind": "chart", "label": label, "year": year, "value": value,
                                "grey": False, "pos": pos})
                else:
                    out.append({"kind": "period", "label": label, "year": year, "value": None,
                                "grey": False, "pos": pos})
                pos += 1
    return out


def index_codes(html: str) -> list[str]:
    """Codes from index-constituent tables (bgcolor #e0e0e0): the direct text
    of the second cell of every direct-child row after the first."""
    codes = []
    for table in parse_html(html).iter():
        if table.tag != "table" or table.attrs.get("bgcolor") != "#e0e0e0":
            continue
        rows = [ch for ch in table.children if isinstance(ch, Node) and ch.tag == "tr"]
        for tr in rows[1:]:
            tds = [ch for ch in tr.children if isinstance(ch, Node) and ch.tag == "td"]
            if len(tds) < 2:
                continue
            code = tds[1].direct_text().strip(" \t\n\r\f\v")
            if code:
                codes.append(code)
    return codes


CELL_TYPE = (T.StructType().add("kind", T.StringType()).add("label", T.StringType()).add("year", T.IntegerType())
             .add("value", T.DoubleType()).add("grey", T.BooleanType()).add("pos", T.IntegerType()))


@F.udf(returnType=T.ArrayType(CELL_TYPE), useArrow=False)
def _cells(html: str | None) -> list[dict]:
    return [c | {"value": None} if c["value"] != c["value"] else c for c in statement_cells(html)]


@F.udf(returnType=T.ArrayType(T.StringType()), useArrow=False)
def _codes(html: str | None) -> list[str]:
    return index_codes(html)


#: What ``extract_statement_cells`` returns.
CELL_SCHEMA = "page_id bigint, ticker string, kind string, label string, year int, value double, grey boolean, pos int"


def extract_statement_cells(pages: DataFrame) -> DataFrame:
    """(page_id, ticker, kind, label, year, value, grey, pos) for every page."""
    return pages.select("page_id", "ticker", F.inline(_cells("html")))


def extract_index_codes(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", F.posexplode(_codes("html")).alias("position", "code")).withColumn("position", F.col("position") + 1)


def resolve_cells(cells: DataFrame) -> DataFrame:
    """One value per (page, label, year): chart points beat grey rows, which
    beat plain rows; within a kind the later one in the page wins."""
    points = cells.where(F.col("kind").isin("row", "chart"))
    priority = (F.when(F.col("kind") == "chart", 2).when(F.col("grey"), 1).otherwise(0))
    source = (F.when(F.col("kind") == "chart", "chart").when(F.col("grey"), "grey_row").otherwise("row"))
    order = F.struct(priority.alias("p"), F.col("pos"))
    return (points.groupBy("page_id", "ticker", "label", "year")
            .agg(F.max_by(F.struct(F.col("value"), source.alias("source")), order).alias("w"))
            .select("page_id", "ticker", "label", "year", "w.value", "w.source"))
