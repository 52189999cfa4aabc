"""Indicator vectors for text columns, by an encoder that can be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def text_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``place`` (of the column in ``columns``), ``column`` and ``value`` of every row; a null value reads 'nan'."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("nan")).alias("value"))
                                        for i, c in enumerate(columns)])))


def fit_encoder(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of each column, with its ``position`` in the
    vector: column by column, values in code-point order."""
    in_order = Window.orderBy("place", "value")  # as many rows as the columns have values
    return text_values(df, columns).distinct().select("column", "value", (F.row_number().over(in_order) - 1).alias("position"))


def encode(df: DataFrame, encoder: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``size``, the length of the vector, and ``positions``, where it
    is 1. A value that the encoder has not learnt has no position."""
    out = df.withColumn("size", F.lit(encoder.count()))
    for i, c in enumerate(columns):
        known = encoder.where(F.col("column") == c).select(F.col("value").alias(f"value_{i}"), F.col("position").alias(f"position_{i}"))
        out = out.join(known, F.coalesce(out[c], F.lit("nan")) == known[f"value_{i}"], "left").drop(f"value_{i}")
    places = [f"position_{i}" for i, _ in enumerate(columns)]
    return out.withColumn("positions", F.array_sort(F.array_compact(F.array(*places)))).drop(*places)
