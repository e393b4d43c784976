"""Building blocks of the streaming jobs: landing-folder sources, batch-keyed result
tables, and the choice of each key's first arrival.

Sinks are written so that replaying a micro-batch after a restart changes
nothing: a batch writes only to folders named by its batch id, in overwrite
mode. Append-style tables keep one folder per batch (``batch=<id>``); tables
that are rewritten per batch keep one full version per batch (``v=<id>``) and
readers take the newest. Previous versions stay readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlake.session import saved

REASON = "_reason"
#: Rows of a micro-batch whose keys are sent whole to every task.
SMALL_BATCH = 1_000_000


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, oldest first, ``files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now (in micro-batches), then stop; resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class BatchTable:
    """A result table written by micro-batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Append-style: one folder per batch.
    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/batch={batch_id}")

    def read_batches(self, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before one."""
        try:
            rows = (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(self.root)
            return (rows if before is None else rows.filter(F.col("batch") < before)).drop("batch")
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)

    def _compacted_upto(self) -> int | None:
        try:
            row = self.spark.read.parquet(f"{self.root}/_compacted").agg(F.max("upto")).first()
        except AnalysisException:
            return None
        return None if row is None or row[0] is None else int(row[0])

    def read_totals(self, keys: Sequence[str], schema: T.StructType) -> DataFrame:
        """Sums per key over all batches (for sinks that append what each batch adds to its groups).

        Reads the newest compacted base, if any, plus only the batches after it.
        """
        upto = self._compacted_upto()
        parts = [] if upto is None else [self.spark.read.parquet(f"{self.root}/_compacted/upto={upto}")]
        try:
            batches = self.spark.read.parquet(self.root)
            parts.append(batches if upto is None else batches.filter(F.col("batch") > upto))
        except AnalysisException:
            pass
        rows = self.spark.createDataFrame([], schema)
        for part in parts:
            rows = rows.unionByName(part.select(schema.fieldNames()))
        return rows.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in keys])

    def compact(self, keys: Sequence[str], schema: T.StructType) -> int | None:
        """Write every key's sums so far as a compacted base covering all batches.

        Later reads start from the base instead of every batch folder. Batch
        folders are left in place (a retention job may remove those the base
        covers). Returns the last batch id the base covers.
        """
        try:
            row = self.spark.read.parquet(self.root).agg(F.max("batch")).first()
        except AnalysisException:
            return None
        if row is None or row[0] is None:
            return None
        last = int(row[0])
        self.read_totals(keys, schema).write.mode("overwrite").parquet(f"{self.root}/_compacted/upto={last}")
        return last

    # Rewritten per batch: one full version per batch.
    def latest_version(self, before: int | None = None) -> int | None:
        try:
            versions = self.spark.read.parquet(self.root).select("v").distinct()
        except AnalysisException:
            return None
        if before is not None:
            versions = versions.filter(F.col("v") < before)
        row = versions.agg(F.max("v")).first()
        return None if row is None or row[0] is None else int(row[0])

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def read_latest(self, schema: T.StructType | None = None) -> DataFrame:
        version = self.latest_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(self.root)
            return self.spark.createDataFrame([], schema)
        return self.read_version(version)

    def write_version(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")

    def previous(self, batch_id: int, schema: T.StructType) -> DataFrame:
        """The version a batch builds on: the newest one written by an earlier batch."""
        version = self.latest_version(before=batch_id)
        return self.spark.createDataFrame([], schema) if version is None else self.read_version(version)


def first_arrivals(batch: DataFrame, seen: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row in ``order`` of each ``key`` of a batch that ``seen`` does not hold yet.

    The choice does not depend on how the batch's rows are laid out. Only keys are shuffled to find those
    that come again, in the batch or in ``seen``; a row whose key is new and single goes through as it is.
    A small batch picks its keys out of ``seen`` without a shuffle; for a large one all are shuffled, so
    that no task and no broadcast holds the keys of a whole batch.
    """
    small = batch.count() <= SMALL_BATCH
    own, known = batch.select(F.col(key).alias("_key")), seen.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"))
    if small:
        known = known.join(F.broadcast(own), "_key", "left_semi")
    both = (own.select("_key", F.lit(1).alias("_own"), F.lit(False).alias("_known"))
            .unionByName(known.select("_key", F.lit(0).alias("_own"), F.lit(True).alias("_known"))))
    again = saved(both.groupBy("_key").agg(F.sum("_own").alias("_own"), F.max("_known").alias("_known"))
                  .filter("_own > 1 or _own = 1 and _known").select("_key", "_known"), "repeated-keys")
    marked = batch.join(F.broadcast(again) if small else again, F.col(key).eqNullSafe(F.col("_key")), "left")
    row = F.min_by(F.struct(*batch.columns), F.struct(*order))
    firsts = marked.filter("not _known").groupBy("_key").agg(row.alias("_row")).select("_row.*")
    return marked.filter("_known is null").select(batch.columns).unionByName(firsts)
