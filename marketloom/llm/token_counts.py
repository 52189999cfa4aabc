"""Exact token counts for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .library_encoder import library_encoder


def length_histogram(docs: DataFrame, path: str, text_col: str = "text", by: str | None = None) -> DataFrame:
    """Documents by encoded length, and by the column ``by`` if given.

    Texts are encoded whole with the tokenizer file ``path``; a null text
    counts as empty. Each batch counts its own lengths first, so what is
    shuffled does not grow with copies or with a frequent group.
    """
    group = F.col(by).cast("string") if by else F.lit(None).cast("string")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(path).encode
        for b in batches:
            lengths = [len(encode(t)) // 4 if t else 0 for t in b.column(1).to_pylist()]
            found = Counter(zip(b.column(0).to_pylist(), lengths))
            parts, sizes = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array(sizes, pa.int64()), pa.array(found.values(), pa.int64())],
                                             ["part", "length", "n"])

    rows = docs.select(group.alias("part"), F.col(text_col).alias("text"))
    parts = rows.mapInArrow(count, "part string, length long, n long")
    return parts.groupBy("part", "length").agg(F.sum("n").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit means, for every length that occurs.

    Per ``part`` and ``length``, taken as a limit: ``n_docs`` of just this
    length, ``docs_over`` and ``tokens_over`` (documents longer than it and all
    their tokens), ``tokens_kept`` (all tokens if each text is cut at the
    limit), ``total_tokens``, and ``quantile``, the share of documents no
    longer than it. Between two lengths that occur the counts of the smaller
    hold and ``tokens_kept`` rises by ``docs_over`` a token.
    """
    longer = Window.partitionBy("part").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("part")
    tokens = F.col("length") * F.col("n_docs")
    return (histogram
            .withColumn("docs_over", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_over", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
            .withColumn("total_tokens", F.sum(tokens).over(whole))
            .withColumn("tokens_kept", F.col("total_tokens") - F.col("tokens_over") + F.col("length") * F.col("docs_over"))
            .withColumn("quantile", 1 - F.col("docs_over") / F.sum("n_docs").over(whole)))
