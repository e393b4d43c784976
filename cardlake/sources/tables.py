"""Versioned table folders for a file-based warehouse.

Parquet files cannot be updated in place, and a job must never overwrite the
files it is reading. Each table therefore lives in version folders
``<root>/<table>/v000001-<attempt>`` and a small version log ``<root>/<table>/_log`` (a
Parquet table with one row per committed version). Writers add a new version
and then log its folder; readers take the latest logged version, and every earlier
version stays readable. A folder that a stopped run left without a log entry does
not count, and the next attempt writes one of its own. Appends add files to the current version's folder
through Spark's commit protocol. One writer per table is assumed.

A table may be split into parts by a hash of its key. A change to some keys then
rewrites only the parts that hold them: the new version logs new folders for these
and keeps those of all others.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schema", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("parts", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
])
PART = "_part"
#: The operation of a version that leaves the stored rows of its parts in place.
APPEND = "append"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this writer has seen or committed (one writer per table).
        self._known: dict[str, int] = {}
        self._folders: dict[tuple[str, int], str] = {}
        self._declared: dict[str, tuple[str | None, str | None, int | None]] = {}

    def _log_path(self, table: str) -> str:
        return f"{self.root}/{table}/_log"

    def _new_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}-{uuid.uuid4().hex[:12]}"

    def log(self, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def current_version(self, table: str) -> int | None:
        if table in self._known:
            return self._known[table]
        row = self.log(table).agg(F.max("version").alias("v")).first()
        if row is None or row["v"] is None:
            return None
        self._known[table] = int(row["v"])
        return self._known[table]

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def path(self, table: str, version: int | None = None) -> str:
        if version is None:
            version = self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no version under {self.root}")
        if (table, version) not in self._folders:
            row = self.log(table).filter(F.col("version") == version).select("path").first()
            if row is None:
                raise FileNotFoundError(f"table {table!r} has no version {version} under {self.root}")
            self._folders[table, version] = row["path"]
        return self._folders[table, version]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        if self.declaration(table)[2]:
            return self.read_parts(table, version=version)
        return self.spark.read.parquet(self.path(table, version))

    def part_folders(self, table: str, version: int | None = None) -> dict[int, list[str]]:
        """The folders of each part of a split table that has rows: those since its rows were last replaced."""
        logged = self.log(table).filter(F.col("part").isNotNull())
        if version is not None:
            logged = logged.filter(F.col("version") <= version)
        replaced = F.max(F.when(F.col("operation") != APPEND, F.col("version"))).over(Window.partitionBy("part"))
        live = (logged.withColumn("_replaced", F.coalesce(replaced, F.lit(0)))
                .filter((F.col("version") >= F.col("_replaced")) & F.col("path").isNotNull()))
        folders: dict[int, list[str]] = {}
        for row in live.select("part", "path").collect():
            folders.setdefault(row["part"], []).append(row["path"])
        return folders

    def read_parts(self, table: str, parts: Sequence[int] | None = None, version: int | None = None) -> DataFrame:
        """A split table, or only the given parts of it."""
        schema = T.StructType.fromJson(json.loads(self.declaration(table)[0]))
        folders = [path for part, own in self.part_folders(table, version).items() if parts is None or part in parts for path in own]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def declaration(self, table: str) -> tuple[str | None, str | None, int | None]:
        """(declared schema as JSON, declared key, number of parts) of the table's first version."""
        if table not in self._declared:
            row = self.log(table).orderBy("version").select("schema", "key", "parts").first()
            self._declared[table] = (None, None, None) if row is None else tuple(row)
        return self._declared[table]

    def _commit(self, table: str, version: int, path: str, operation: str, part_paths: dict[int, str | None] | None = None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        declared = self._declared.get(table, (None, None, None))
        entries = [(version, path, operation, now, *declared, None)] if part_paths is None else [
            (version, own, operation, now, *declared, part) for part, own in part_paths.items()]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path(table))
        self._known[table] = version
        self._folders[table, version] = path

    def create(self, table: str, schema: T.StructType, key: str | None = None, parts: int | None = None) -> bool:
        """Create an empty first version declared with ``schema`` and ``key`` if the table is absent.

        With ``parts`` the table is split into so many by its key, and changes through ``write_parts``.
        """
        if self.exists(table):
            return False
        path = self._new_path(table, 1)
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        self._declared[table] = (schema.json(), key, parts)
        self._commit(table, 1, path, "create")
        return True

    def parts_of(self, table: str, rows: DataFrame) -> list[int]:
        """The parts of a split table in which the keys of ``rows`` belong."""
        return [row[0] for row in rows.select(self._part(table)).distinct().collect()]

    def _part(self, table: str) -> Column:
        _, key, parts = self.declaration(table)
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART)

    def write_parts(self, table: str, df: DataFrame, parts: Sequence[int], operation: str = "merge",
                    order: Sequence[str] = ()) -> int:
        """Replace the rows of ``parts`` by ``df`` in the table's next version, or add ``df`` if ``operation`` is APPEND.

        Files are sorted by ``order``.
        ``df`` may only have keys that belong to ``parts``. All other parts keep their files.
        """
        declared = T.StructType.fromJson(json.loads(self.declaration(table)[0]))
        version = self.current_version(table) + 1
        path = self._new_path(table, version)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields]).withColumn(PART, self._part(table))
        # Rebalancing cuts large parts into several files and gathers small ones in a task.
        rows.hint("rebalance", PART).sortWithinPartitions(PART, *order).write.partitionBy(PART).mode("errorifexists").parquet(path)
        # Only parts with rows have files, so the names of the files tell which these are.
        files = self.spark.read.schema(f"{PART} int").parquet(path).inputFiles()
        filled = {int(file.rsplit("/", 2)[1].removeprefix(f"{PART}=")) for file in files}
        self._commit(table, version, path, operation, {p: f"{path}/{PART}={p}" if p in filled else None for p in parts})
        return version

    def write_version(self, table: str, df: DataFrame, operation: str = "write") -> int:
        """Write ``df`` as the table's next version (never over an existing folder).

        When the table was declared with a schema, ``df`` is written in that
        schema's column order and types.
        """
        current = self.current_version(table) or 0
        version = current + 1
        schema_json, _, parts = self.declaration(table)
        if parts:
            raise ValueError(f"table {table!r} is split into parts; change it by write_parts")
        if schema_json:
            declared = T.StructType.fromJson(json.loads(schema_json))
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
        path = self._new_path(table, version)
        df.write.mode("errorifexists").parquet(path)
        self._commit(table, version, path, operation)
        return version

    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df``'s rows to the current version (its stored rows are untouched)."""
        df.write.mode("append").parquet(self.path(table))


def register_tables(store: TableStore, database: str, tables: list[str]) -> None:
    """Expose the current versions as catalog tables ``database.<table>``.

    Creates the database and each table if absent and points every table at
    its table's current version folder, so SQL users always read the newest
    complete version (repointing is a metadata change; readers of the previous
    version are not disturbed).
    """
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in tables:
        location = store.path(table)
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
