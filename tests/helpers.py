import datetime
import math

import duckdb
import pandas as pd

LANDING = ["listings", "price_bars", "statement_items", "insider_trades", "snapshots",
           "vendor_pages", "label_map"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            v = v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False)]
    idx = [list(got.columns).index(k) for k in keys]

    def sort_key(t):
        return tuple((x is None, str(x)) for x in (t[i] for i in idx))
    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for a, b in zip(g, w):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (col, a, b)
            else:
                assert x == y, (col, a, b)
