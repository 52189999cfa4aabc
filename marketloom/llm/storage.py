"""Tables and raw files that a job keeps in the folder all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a folder of its own for one run, under ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def keep(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table and return that table.

    It cuts the lineage: a lost executor costs no recomputation, a result that
    is read twice is computed once, and Spark knows the table's size when it
    chooses between a broadcast and a shuffle.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str):
    """pyarrow's file system for ``uri`` and the path in it; works in tasks too."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


def spread(rows: DataFrame, n_bytes: int, *keys: str, task_bytes: int = 32 << 20) -> DataFrame:
    """``rows``, which are small themselves but make a task read ``n_bytes`` in all,
    dealt to as many tasks as that takes. Left to itself, Spark would merge them into one."""
    return rows.repartition(max(1, -(-n_bytes // task_bytes)), *keys)


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, or a variation that clashes with none of ``columns``."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def append_column(df: DataFrame, source: str, name: str, kind: str, make: Callable[[pa.Array], pa.Array], at_once: int = 500) -> DataFrame:
    """``df`` with the column ``name`` that ``make`` derives from ``at_once`` values
    of ``source`` at a time. Only these travel to the Python workers, which hold the
    results of no more rows than that; a column that bears the name is replaced."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for i in range(0, len(values), at_once):
                yield make(values.slice(i, at_once))

    return df.withColumn(name, F.arrow_udf(each, kind)(df[source]))


def text_key(text_col: str) -> Column:
    """Hash of a text that, next to the id, tells rows apart whose ids repeat. Null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def match_rows(docs: DataFrame, decisions: DataFrame, how: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` joined with ``decisions`` (``id``, ``text_key`` and more) by row: the
    columns of ``docs``, and those that the decisions add unless the join is a semi or anti join."""
    added = [c for c in decisions.columns if c not in ("id", "text_key")] if how == "inner" else []
    keyed = docs.withColumn(key := free_name(docs.columns, "text_key"), text_key(text_col)).alias("d")
    right = decisions.toDF(*[free_name(keyed.columns, c) if c in ("id", "text_key") else c for c in decisions.columns])
    names = dict(zip(decisions.columns, right.columns))
    same = keyed[id_col].cast("long").eqNullSafe(right[names["id"]]) & (keyed[key] == right[names["text_key"]])
    return keyed.join(right, same, how).select(*[keyed[c] for c in docs.columns], *[right[c] for c in added])
