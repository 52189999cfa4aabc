"""Writers for the tables the jobs maintain."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    fmt: str = "parquet", **options) -> str:
    """Replace the table at ``path`` with ``df``; a rerun writes the same table."""
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and its path there."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _hadoop_path(spark, path)
    return bool(fs.exists(found))


def keep_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Store a table's schema next to its data, so that the table can be read
    while it has no rows: before the first write, or after one that was stopped."""
    if path_exists(spark, f"{path}/_schema"):
        return
    fs, part = _hadoop_path(spark, f"{path}/_schema-new")
    out = fs.create(part, True)
    out.write(bytearray(schema.json().encode()))
    out.close()
    fs.rename(part, _hadoop_path(spark, f"{path}/_schema")[1])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``append_new_keys`` or ``upsert_partitions`` maintains."""
    if not path_exists(spark, f"{path}/_schema"):
        return spark.read.parquet(path)
    fs, found = _hadoop_path(spark, f"{path}/_schema")
    stream = fs.open(found)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return spark.read.schema(StructType.fromJson(json.loads(text))).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    from ..session import cut_lineage as cut
    return cut(df)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None) -> str:
    """Append only the rows whose key is not in the table yet.

    Rerunning a batch, or resuming after a stop mid-append, adds no duplicate
    and loses nothing: rows already written are skipped by a left-anti join on
    the key (a key lookup, not a full comparison of rows).
    """
    known = path_exists(spark, path)
    keep_schema(spark, path, df.schema)
    new = df.dropDuplicates(keys)
    if known:
        existing = read_table(spark, path)
        if partition_by:
            # a key never moves between partitions, so only the partitions
            # this batch writes to need to be looked up
            new = cut_lineage(new)
            touched = new.select(*partition_by).distinct().collect()
            cond = F.lit(False)
            for row in touched:
                match = F.lit(True)
                for c in partition_by:
                    match = match & F.col(c).eqNullSafe(F.lit(row[c]))
                cond = cond | match
            existing = existing.where(cond)
        new = new.join(existing.select(*keys), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def with_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn("year", F.year(date_col))


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: list[str],
                      partition_col: str, combine=None) -> str:
    """Merge ``updates`` into the table at ``path`` by key, rewriting only the
    partitions the updates touch (dynamic partition overwrite).

    ``combine(existing_and_updates)`` reduces rows of one key to the row to
    keep; by default the update replaces the existing row.

    Replacing a partition deletes its old files first, so a stop in between
    would lose them. The merged rows are therefore published under
    ``<path>-log`` before the table is touched, and the next merge first
    replaces again whatever a stopped one left unfinished.
    """
    from ..session import cut_lineage
    log = f"{path}-log"
    known = path_exists(spark, path)
    keep_schema(spark, path, updates.schema)
    left = latest_version(spark, log)
    if left and not path_exists(spark, f"{log}/_applied/{left.rpartition('/')[2]}"):
        _replace_partitions(spark, left, path, partition_col)
    merged = updates
    if known:
        # read twice below (touched partitions, then the merge)
        updates = cut_lineage(updates)
        parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
        current = read_table(spark, path).where(F.col(partition_col).isin(parts))
        if combine is None:
            kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = combine(current.unionByName(updates))
    version = publish_version(spark, merged, log)
    _replace_partitions(spark, version, path, partition_col)
    fs, written = _hadoop_path(spark, version)
    fs.delete(written, True)  # this run wrote it, and the table now holds its rows
    return path


def _replace_partitions(spark: SparkSession, version: str, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` that the published rows of ``version`` fall into."""
    (read_table(spark, version).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    log, _, name = version.rpartition("/")
    fs, marker = _hadoop_path(spark, f"{log}/_applied/{name}")
    fs.create(marker, True).close()


def publish_version(spark: SparkSession, df: DataFrame, base: str, partition_by: list[str] | None = None,
                    fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``base`` and publish it atomically.

    The data goes to a fresh folder; only after the write has completed is a
    marker file created under ``base/_published``. Readers take the newest
    published version, so they see either the previous export or the new one,
    never a half-written folder. Earlier versions are left in place.
    """
    import time
    import uuid
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{base}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    fs, marker = _hadoop_path(spark, f"{base}/_published/{version}")
    fs.create(marker, False).close()
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest published version under ``base``."""
    fs, marker_dir = _hadoop_path(spark, f"{base}/_published")
    if not fs.exists(marker_dir):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(marker_dir))
    return f"{base}/{names[-1]}" if names else None
