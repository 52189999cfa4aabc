"""Jobs over the text tables under a folder: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, exact_dedup, lm_scoring, mixing, personal_data, quality, sharding, simhash, token_counts, token_files, warc
from .storage import new_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document the equal one that stays and the size of its group."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token-id files and reads back where each lies,
    its length and a checksum of its ids."""
    manifest = token_files.write_token_files(documents(spark, root), bpe.tokenizer_file("byte_bpe_50k.json"),
                                             new_folder(spark, "token-files"), end_id=2)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shuffled_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as 24 shuffled shards of equal row counts and
    reports each one's shard, slot, size and checksum as read back."""
    docs = documents(spark, root).select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return (sharding.shuffle_into_shards(docs, "doc_id", 24, new_folder(spark, "shards"), seed=17)
            .select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def page_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages as WARC, each distinct payload once, and lists the
    records as read back."""
    folder = warc.archive_pages(spark.read.parquet(f"{root}/pages.parquet"))
    return warc.resolve_revisits(warc.read_archives(spark, folder), new_folder(spark, "warc-records")).select(
        warc.id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.id_of("refers_to").alias("refers_to"))


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per source and document length, what a context limit of that length keeps."""
    histogram = token_counts.length_histogram(documents(spark, root), bpe.tokenizer_file("byte_bpe_50k.json"), by="source")
    return token_counts.context_limits(histogram).withColumnRenamed("part", "source").withColumnRenamed("length", "context_limit")


def bpe_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Encodes all documents and decodes them again; digests of ids and text."""
    path = bpe.tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_texts(documents(spark, root).select("doc_id", "text"), path).drop("text")
    return bpe.decode_ids(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document its fingerprint and the smallest document near it."""
    found = simhash.near_duplicates(documents(spark, root))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Mixes all documents to one and a half times their words, the sources
    weighing 5, 2, 1 in turn; what each document contributes."""
    found = mixing.mix_sources(documents(spark, root), [5, 2, 1], 1.5)
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    found = quality.judge(documents(spark, root))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")


def pseudo_likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    """How probable a language model trained on all documents finds each one."""
    return lm_scoring.pseudo_likelihood(documents(spark, root))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how many emails, IP addresses, cards and
    phone numbers, a digest of where these lie, and all spans."""
    found = personal_data.find_personal_data(documents(spark, root)).select("doc_id", "spans")
    kinds = personal_data.KINDS[:4]
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] != kind), True)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text("spans", kinds), 256).alias("base_sha256"),
                        personal_data.spans_text("spans").alias("spans"))
