"""From raw documents to an encoded training mix, stage by stage.

``run(spark, root)`` reads ``documents`` under ``root``. Each stage gets what the
one before it kept, as a table written to the folder that all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import bpe, exact_dedup, mixing, quality, simhash
from marketloom.llm.storage import keep, new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the base rules or lie far from their group."""
    return quality.keep_good(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the last of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first of texts whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and drops documents until each source has its share of words."""
    return mixing.take_mix(docs, [5, 2, 1], 1.5)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the token ids of each text and the text that they decode to."""
    path = bpe.tokenizer_file("word_bpe_49k.json")
    return bpe.decode_ids(bpe.encode_texts(docs, path), path)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    folder = new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, root), folder, f"stage-{number}")
    return docs
