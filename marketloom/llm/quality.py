"""Quality rules: base rules, then robust multivariate outliers.

Each document gets a vector of transformed text statistics. For every language
and source a minimum-covariance-determinant estimate finds the centre and the
covariance of the densest part of its documents: starting from medians, it
keeps the share of documents nearest to the current estimate and estimates
anew from them, which never raises the determinant. A document whose
Mahalanobis distance from its group's estimate is far beyond the quartiles of
the group's distances is rejected.
Every step is an aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import keep, match_rows, new_folder, text_key

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
#: Transformed statistics.
VECTOR = ["log_words", "log_word_chars", "symbols", "repeated_lines", "repeated_words", "capitals", "marks"]
#: Added to every spread, so that a statistic that is equal in most of a group leaves its covariance invertible.
FLOOR = 0.05
#: Lines and words without repeats that are added to each text, so that one repeated line says little in a short one.
MORE_LINES, MORE_WORDS = 20, 200
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEW_WORDS, REPEATED_PERCENT = 50, 50


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter(map(known.setdefault, words, range(len(words))), np.int64, len(words))
    n = len(words)
    pairs = ids[:-1] * n + ids[1:]
    if n > 1 << 20:  # keeps the numbers of three words below 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    again[starts] += 1
    np.subtract.at(again, np.minimum(starts + 3, n), 1)
    return int((np.cumsum(again[:n]) > 0).sum())


def text_statistics(text: bytes) -> tuple:
    """The counts, then the vector, of one UTF-8 text."""
    words = text.split()  # bytes: ASCII white space only
    joined = b"".join(words)
    n = len(words)
    chars = len(joined) if joined.isascii() else len(joined.decode())
    symbols = sum(map(joined.count, (bytes([s]) for s in SYMBOLS)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    again = repeated_words(words)
    capitals = len(joined) - len(joined.translate(None, UPPER))
    letters = capitals + len(joined) - len(joined.translate(None, LOWER))
    marks = joined.count(b"!") + joined.count(b"?")
    return (n, chars, symbols, dup_lines, again,
            np.log1p(n), np.log1p(chars / max(1, n)), np.sqrt(symbols / max(1, n)), np.sqrt(dup_lines / (MORE_LINES + len(lines))),
            np.sqrt(again / (MORE_WORDS + n)), np.sqrt(capitals / max(1, letters)), np.sqrt(marks / max(1, n)))


def statistics(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str]) -> DataFrame:
    """``id``, ``text_key``, ``lang``/``source`` style groups as ``g0``, ``g1`` ..., the counts and the vector."""
    names = ["id", "text_key", *[f"g{i}" for i in range(len(group_cols))]]
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("text_key"),
                       *[F.col(c).cast("string").alias(f"g{i}") for i, c in enumerate(group_cols)], text.alias("text"))
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(VECTOR)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = list(zip(*map(text_statistics, b.column(b.num_columns - 1).to_pylist()))) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *(pa.array(c, k) for c, k in zip(found, kinds))],
                                             [*names, *COUNTS, *VECTOR])

    fields = ["id long", "text_key long", *[f"{n} string" for n in names[2:]], *[f"{c} long" for c in COUNTS], *[f"{v} double" for v in VECTOR]]
    return rows.mapInArrow(make, ", ".join(fields))


def pool_small_groups(rows: DataFrame, levels: int, least: int) -> DataFrame:
    """``rows`` with ``pool``, the group to which a document is compared, and
    ``serves``, the groups whose estimates it enters. Groups of fewer than
    ``least`` documents are pooled by all but the last of their columns, and so
    on. What is left at the end is compared to all documents, those of large
    groups included, that share as many of the columns as leave enough of them.
    Only a corpus of fewer than ``least`` documents stays without a pool."""
    names = [f"g{i}" for i in range(levels)]
    groups = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).withColumn("pool", F.lit(None).cast("string"))

    def named(kind, n):
        return F.to_json(F.array(F.lit(f"{kind}{n}"), *[F.coalesce(F.concat(F.lit("="), g), F.lit("")) for g in names[:n]]))

    for n in range(levels, -1, -1):
        name = named("", n)
        left = F.sum(F.when(F.col("pool").isNull(), F.col("n"))).over(Window.partitionBy(*names[:n]))
        groups = groups.withColumn("left", left).withColumn(
            "pool", F.coalesce("pool", F.when(F.col("left") >= least, name))).drop("left")
    serves = [F.col("pool")]
    for n in range(levels - 1, -1, -1):
        whole = Window.partitionBy(*names[:n])
        groups = groups.withColumn("whole", F.sum("n").over(whole)).withColumn(
            "pool", F.coalesce("pool", F.when((F.col("whole") >= least) | F.lit(n == 0), named("all ", n)))).drop("whole")
        groups = groups.withColumn(f"wanted{n}", F.max(F.when(F.col("pool") == named("all ", n), F.col("pool"))).over(whole))
        serves.append(F.col(f"wanted{n}"))
    groups = groups.withColumn("serves", F.array_distinct(F.array_compact(F.array(*serves))))
    same = F.lit(True)
    for g in names:
        same = same & F.col(f"r.{g}").eqNullSafe(F.col(f"p.{g}"))
    return rows.alias("r").join(groups.alias("p"), same).select("r.*", "p.pool", "p.serves")


def distance(vector: list[str]) -> F.Column:
    """Squared Mahalanobis distance from ``centre`` under ``inverse`` (row by row)."""
    p = len(vector)
    off = [F.col(v) - F.col("centre")[i] for i, v in enumerate(vector)]
    return sum((off[i] * off[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)), F.lit(0.0))


def minimum_covariance(rows: DataFrame, folder: str, fence: float, share: float = 0.75, gain: float = 0.01) -> DataFrame:
    """``pool``, ``centre`` and ``inverse`` covariance of the ``share`` of each
    pool's documents with the smallest determinant that the steps arrive at, and
    ``limit``: the upper quartile of all the pool's distances and ``fence`` times
    the range between the quartiles. A pool takes steps for as long as each one
    lowers the logarithm of the determinant by ``gain``; the floor bounds it from below."""
    vector, p = VECTOR, len(VECTOR)
    quartiles = rows.groupBy("pool").agg(*[F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(v) for v in vector])
    # the first estimate: medians, and spreads as a normal distribution with these quartiles has
    spreads = [F.greatest(F.lit(FLOOR), (F.col(v)[2] - F.col(v)[0]) / 1.35) for v in vector]
    unit = F.array(*[1 / (spreads[i] * spreads[i]) if i == j else F.lit(0.0) for i in range(p) for j in range(p)])
    state = keep(quartiles.select("pool", F.array(*[F.col(v)[1] for v in vector]).alias("centre"), unit.alias("inverse"),
                                  F.lit(float("inf")).alias("log_det")), folder, "estimate-0")
    moments = [F.avg(v) for v in vector] + [F.avg(F.col(a) * F.col(b)) for i, a in enumerate(vector) for b in vector[i:]]

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(p)
        for b in batches:
            out = []
            for pool, m in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                centre, cov = np.array(m[:p]), np.zeros((p, p))
                cov[upper] = m[p:]
                cov = cov + np.triu(cov, 1).T - np.outer(centre, centre) + FLOOR ** 2 * np.eye(p)
                out.append((pool, centre.tolist(), np.linalg.inv(cov).reshape(-1).tolist(), float(np.linalg.slogdet(cov)[1])))
            kinds = [pa.string(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()]
            cols = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds)], ["pool", "centre", "inverse", "log_det"])

    finished = None
    for step in count(1):
        placed = rows.join(state, "pool").withColumn("d", distance(vector))
        cut = keep(placed.groupBy("pool").agg(F.percentile_approx("d", share, 10_000).alias("cut")), folder, f"cut-{step}")
        near = placed.join(cut, "pool").where("d <= cut").groupBy("pool").agg(F.array(*moments).alias("moments"))
        old = state.select("pool", F.struct(*state.columns).alias("old"))
        new = near.mapInArrow(invert, state.schema).select("pool", F.struct(*state.columns).alias("new")).join(old, "pool")
        falls = F.col("new.log_det") < F.col("old.log_det") - gain
        better = F.when(F.col("new.log_det") < F.col("old.log_det"), F.col("new")).otherwise(F.col("old"))
        new = keep(new.select(falls.alias("falls"), better.alias("best")), folder, f"estimate-{step}")
        done, state = new.where("not falls").select("best.*"), new.where("falls").select("best.*")
        finished = finished.union(done) if finished else done
        if state.isEmpty():
            break
    state = keep(finished, folder, "final")
    far = rows.join(state, "pool").groupBy("pool").agg(F.percentile_approx(F.sqrt(distance(vector)), [0.25, 0.75], 1000).alias("q"))
    limits = far.select("pool", (F.col("q")[1] + fence * (F.col("q")[1] - F.col("q")[0])).alias("limit"))
    return keep(state.join(limits, "pool").select("pool", "centre", "inverse", "limit"), folder, "estimate")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"),
          fence: float = 5.0, least: int = 100) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``text_key`` (a hash of the text), the
    counts, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than
    half of its words lie in repeated windows of three words; its ``distance`` is
    null. Estimates come from the documents that pass. One that passes is kept
    unless its distance is beyond its group's quartiles by more than ``fence``
    times their range. Null groups are groups like any other; groups with fewer
    than ``least`` documents are pooled, or compared to their whole language or
    corpus if too few for that.
    """
    folder = new_folder(docs.sparkSession, "quality")
    failed = (F.col("n_words") < FEW_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    rows = keep(statistics(docs, id_col, text_col, list(group_cols)).withColumn("base_failed", failed), folder, "statistics")
    pooled = keep(pool_small_groups(rows.where("not base_failed"), len(group_cols), least), folder, "pooled")
    estimate = minimum_covariance(pooled.select(F.explode("serves").alias("pool"), *VECTOR), folder, fence)
    judged = pooled.join(estimate, "pool", "left").withColumn("distance", F.sqrt(distance(VECTOR)))
    columns = ["id", "text_key", *COUNTS, "base_failed"]
    return judged.select(*columns, "distance", F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True)).alias("kept")).union(
        rows.where("base_failed").select(*columns, F.lit(None).cast("double"), F.lit(False)))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that pass; options as for ``judge``."""
    rejected = judge(docs, id_col, text_col, **options).where("not kept").select("id", "text_key").distinct()
    return match_rows(docs, rejected, "left_anti", id_col, text_col)
