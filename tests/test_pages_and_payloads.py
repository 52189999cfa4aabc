"""HTML extraction and JSON payload decoding on small inputs built here."""

import json

from marketloom.sources import pages
from marketloom.sources.snapshots import decode_one

# An invented page in the vendor's layout: an index table, a statement row and
# a chart whose categories outnumber its values.
SAMPLE = """
<table bgcolor="#e0e0e0">
  <tr><td>No</td><td>Code</td></tr> <tr><td>1</td><td> AAA </td></tr> <tr><td>2</td><td> </td></tr>
  <tr><td>3</td><td>AAA<b>x</b></td></tr>
</table>
<table><tr class="txt-s1"><td><p class="c">Total Revenues</p></td>
  <td><span class="js-currency-type" data-raw="100" data-date="2021-12-31">100</span></td>
  <td><span class="js-currency-type" data-raw="110" data-date="2022-12-31">110</span></td>
  <td><span class="js-currency-type" data-raw="90">90</span></td>
  <td>-</td></tr>
  <tr class="txt-s1 bg-grey-light"><td><p class="c"> Net income </p></td>
  <td><span class="js-currency-type" data-raw="5" data-date="2021-12-31">5</span></td></tr>
  <tr class="txt-s1"><td>no label</td><td><span class="js-currency-type" data-raw="1" data-date="2021-12-31">1</span></td></tr>
</table>
<div class="chart chart--h250 media--169 financial-chart"
  data-fct-attr="{&quot;serieName&quot;:&quot;Total Revenues&quot;,&quot;categories&quot;:[2022,2023,2024],&quot;data&quot;:[111,120]}"></div>
<div class="chart chart--h250 media--169 financial-chart" data-fct-attr="{not json"></div>
<div class="chart chart--h250 media--169 financial-chart"
  data-fct-attr="{&quot;serieName&quot;:&quot;&quot;,&quot;categories&quot;:[2022],&quot;data&quot;:[1]}"></div>
"""


def test_index_codes_keep_order_and_drop_blanks():
    assert pages.index_codes(SAMPLE) == ["AAA", "AAA"]


def test_statement_cells_and_resolution(spark):
    cells = pages.statement_cells(SAMPLE)
    kinds = {(c["kind"], c["label"], c["year"]) for c in cells}
    assert ("row", "Total Revenues", 2021) in kinds
    assert ("chart", "Total Revenues", 2022) in kinds
    assert ("period", "Total Revenues", 2024) in kinds
    assert ("row", "Net income", 2021) in kinds
    assert not any(c["label"] == "no label" for c in cells)
    rows = [(1, "AAA.L", c["kind"], c["label"], c["year"], c["value"], c["grey"], c["pos"]) for c in cells]
    df = spark.createDataFrame(rows, pages.CELL_SCHEMA)
    got = {(r["label"], r["year"]): (r["value"], r["source"]) for r in pages.resolve_cells(df).collect()}
    assert got[("Total Revenues", 2021)] == (100.0, "row")
    assert got[("Total Revenues", 2022)] == (111.0, "chart")
    assert got[("Total Revenues", 2023)] == (120.0, "chart")
    assert ("Total Revenues", 2024) not in got
    assert got[("Net income", 2021)] == (5.0, "grey_row")


def test_payload_classes():
    # truncated and empty payloads made up for the test
    assert decode_one('{"a": [1, 2')["reason"] == "invalid_json"
    assert decode_one('{"ticker": "AAA.L"}')["reason"] == "empty"
    assert decode_one("{}")["reason"] == "empty"
    table = decode_one('{"columns": ["v"], "index": ["x"], "data": []}')
    assert table["reason"] is None and table["cells"] == []


def test_table_cells_are_typed():
    # a made-up table payload mixing every cell type, with a bare NaN
    doc = {"columns": ["a", "b", "c", "d", "e", "f"], "index": [0, 1.5],
           "data": [[1, "1", True, ["x", "y"], {"min": 1, "max": 2}, None]]}
    text = json.dumps(doc).replace('"data": [[1,', '"data": [[NaN,')
    cells = decode_one(text)["cells"]
    assert len(cells) == 6
    by = {c["column_name"]: c for c in cells}
    assert by["a"]["cell_type"] == "number" and by["a"]["cell_number"] is None
    assert by["b"]["cell_text"] == "1" and by["b"]["cell_number"] is None
    assert by["c"]["cell_text"] == "true"
    assert by["d"]["cell_text"] == '["x","y"]'
    assert by["e"]["cell_text"] == '{"min":1,"max":2}'
    assert by["f"]["cell_text"] is None and by["f"]["cell_number"] is None
    assert cells[0]["row_key"] == "0"
