"""Session set-up and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

EXCHANGE_ZONE = "Europe/London"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "marketloom") -> SparkSession:
    """A session configured the way the jobs expect (UTC session zone, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so that instants convert to exchange dates
    the same way on every cluster, whatever the machines' zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    Only when the session names none (a local run) is a fresh private folder
    created and registered as the checkpoint folder.
    """
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="marketloom-")
        spark.sparkContext.setCheckpointDir(base)
        base = _checkpoint_dir(spark) or base
    return base.rstrip("/")


def table_dir(spark: SparkSession, source_root: str, name: str) -> str:
    """Folder of a derived table for the landing tables under ``source_root``.

    Outputs of different landing roots never share a folder. The root counts
    by its full URI, so a run from another working directory finds the table.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(fs.makeQualified(root).toString().encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/marketloom/{tag}/{name}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return it.

    Used where a plan reads the same expensive intermediate twice; a reliable
    checkpoint survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
