"""Generic DataFrame helpers: column selection, ordering, unions, encodings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = ("double", "float", "bigint", "int", "smallint", "tinyint", "decimal")


def select_columns(df: DataFrame, names: list[str] | None = None, prefix: str | None = None,
                   numeric: bool | None = None) -> DataFrame:
    """Columns by explicit names, by name prefix and/or by numeric type,
    in the frame's order."""
    keep = []
    for f in df.schema.fields:
        if names is not None and f.name not in names:
            continue
        if prefix is not None and not f.name.startswith(prefix):
            continue
        if numeric is not None and (f.dataType.simpleString().split("(")[0] in NUMERIC_TYPES) != numeric:
            continue
        keep.append(f.name)
    return df.select(*keep)


def ordered_rows(df: DataFrame, by: list[str], n: int | None = None, tail: bool = False) -> DataFrame:
    """Rows sorted by ``by``; the first (or, with ``tail``, last) ``n``.

    With ``n`` the plan is a distributed top-k (each task keeps its n best),
    never a full sort into one task.
    """
    order = [F.col(c).desc() for c in by] if tail else [F.col(c).asc() for c in by]
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def union_panels(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns absent from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def one_hot(df: DataFrame, col: str, values: list[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 indicator column per listed value (``<prefix><value>``).

    The value list is the caller's (e.g. the listing universe), so the output
    schema does not depend on which values a batch happens to contain.
    """
    prefix = f"{col.capitalize()}_" if prefix is None else prefix
    return df.withColumns({f"{prefix}{v}": (F.col(col) == F.lit(v)).cast("int") for v in values})
