"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep

#: Edges that a task writes at most, and tasks that write however few edges. Without the latter, each
#: step would write a file for every shuffle partition, and a task starts processes for every file.
EDGES_PER_TASK, FEW_TASKS = 100_000, 8


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, label)`` for every node of ``edges`` (columns ``a`` and ``b``, long);
    ``label`` is the smallest node reachable.

    Alternates two rewritings until nothing changes: each node hands its
    smallest neighbour to the larger ones, then to the smaller ones. Edges
    never grow in number, long chains halve, and every component ends as a
    star around its smallest node. Frequent nodes are aggregated before the
    shuffle; the joins are plain ones, which Spark can split where they are skewed.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def store(df: DataFrame, name: str) -> DataFrame:
        return keep(tidy(df).coalesce(max(FEW_TASKS, -(-seen[0] // EDGES_PER_TASK))), folder, name)

    def mark(df: DataFrame):
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = keep(tidy(edges), folder, "edges-0")
    seen, step = mark(current), 0
    while seen[0]:
        step += 1
        both = current.select("a", "b").union(current.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = store(large, f"edges-{step}-large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        current = store(small, f"edges-{step}")
        now = mark(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
