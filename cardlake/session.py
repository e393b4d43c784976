"""Session settings and scratch locations.

Jobs that write (warehouse loads, versioned tables, streaming checkpoints) place
their files under the session's ``spark.checkpoint.dir``: on a cluster that is the
shared folder every executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.caseSensitive": "false",
}

#: Bytes of a file that a task reads at most under ``small_splits``.
SPLIT_BYTES = 16 << 20


def build_session(master: str | None = None, app_name: str = "cardlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the cluster names none: writing jobs must not fall back to a
    machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    Cuts the lineage: later steps read the files, which every executor reaches,
    so neither a reuse nor a lost executor computes ``df`` again.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def rows_per_batch(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Python functions that run meanwhile get at most ``rows`` rows at a time, so that wide rows do not fill the memory."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Tasks that run meanwhile read at most SPLIT_BYTES of a file, so that sorting what a task read takes little memory.

    By default, splits grow with the files until they have 128 MB, which in compact columns is many millions of rows.
    """
    return _setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
