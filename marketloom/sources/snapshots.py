"""Decoding of JSON snapshot payloads.

Payloads are vendor JSON with bare ``NaN`` tokens, three envelope styles and
cells that mix numbers, text, flags, lists and objects. Spark's JSON reader
cannot tell a quoted ``"0.5"`` from a number ``0.5`` once both land in a
string column, so table payloads are classified by a small Python
helper that parses each payload once and emits typed cells. Everything else
(object and list payloads) is read with ``from_json`` and explicit schemas.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_TYPE = T.StructType([
    T.StructField("row_pos", T.IntegerType()), T.StructField("row_key", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("cell_type", T.StringType()),
    T.StructField("cell_number", T.DoubleType()), T.StructField("cell_text", T.StringType()),
])
DECODED_TYPE = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("cells", T.ArrayType(CELL_TYPE)),
])


def _compact(value) -> str:
    return _whole(json.dumps(value, separators=(",", ":"), ensure_ascii=False, allow_nan=True))


def _whole(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 lacks, as question marks."""
    return text.encode("utf-8", "replace").decode()


def _key_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, str):
        return _whole(value)
    return _compact(value)


def _cell(value):
    """(type, number, text) of one JSON cell."""
    if value is None:
        return "null", None, None
    if isinstance(value, bool):
        return "bool", None, "true" if value else "false"
    if isinstance(value, (int, float)):
        number = float(value)
        return "number", (None if math.isnan(number) else number), None
    if isinstance(value, str):
        return "string", None, _whole(value)
    if isinstance(value, list):
        return "list", None, _compact(value)
    return "object", None, _compact(value)


def _is_table(doc) -> bool:
    return (isinstance(doc, dict) and isinstance(doc.get("columns"), list)
            and isinstance(doc.get("index"), list) and isinstance(doc.get("data"), list))


def decode_one(payload: str) -> dict:
    """Classify one payload and, for a table, list its typed cells."""
    try:
        doc = json.loads(payload)
    except (ValueError, TypeError):
        return {"reason": "invalid_json", "kind": None, "cells": None}
    if isinstance(doc, dict) and set(doc) <= {"ticker"}:
        return {"reason": "empty", "kind": "object", "cells": None}
    if not _is_table(doc):
        kind = "object" if isinstance(doc, dict) else ("list" if isinstance(doc, list) else "scalar")
        return {"reason": None, "kind": kind, "cells": None}
    columns, index, data = doc["columns"], doc["index"], doc["data"]
    cells = []
    for i, key in enumerate(index):
        if i >= len(data) or not isinstance(data[i], list):
            continue
        row = data[i]
        for j, name in enumerate(columns):
            if j >= len(row):
                break
            kind, number, text = _cell(row[j])
            cells.append({"row_pos": i, "row_key": _key_text(key), "column_name": _key_text(name),
                          "cell_type": kind, "cell_number": number, "cell_text": text})
    return {"reason": None, "kind": "table", "cells": cells}


#: One decoded struct per payload. Cells take far more room than their payload, so
#: this is a plain function, fed with a hundred payloads at a time, not an Arrow-batched one.
decode_payload = F.udf(decode_one, DECODED_TYPE, useArrow=False)


def with_decoded(snapshots: DataFrame) -> DataFrame:
    """Snapshots plus ``_d`` = (reason, kind, cells)."""
    return snapshots.withColumn("_d", decode_payload(F.col("payload")))


def latest_first() -> Column:
    """Ordering of snapshots where the latest wins: fetched_at (NULL oldest),
    then the larger snapshot_id."""
    return F.struct(F.col("fetched_at").isNotNull().alias("_has"), F.col("fetched_at"), F.col("snapshot_id"))


def latest_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """(ticker, snapshot_id) of each ticker's latest snapshot."""
    return (snapshots.groupBy("ticker")
            .agg(F.max_by("snapshot_id", latest_first()).alias("snapshot_id")))


def parse_instant(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS+hh:mm', '...Z' or ISO 'T' forms to an instant."""
    t = F.regexp_replace(F.trim(text), "T", " ")
    t = F.regexp_replace(t, r"(\.\d{6})\d+", "$1")
    t = F.regexp_replace(t, "Z$", "+00:00")
    return F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
