"""JSON feed files: read under a declared schema, write as JSON Lines or as arrays.

JSON Lines (one object per line) is the scalable layout: Spark splits large
files across tasks. Multi-line arrays must be read whole per file, so large
array feeds should arrive as many files. Both keep unparseable records in
``_corrupt_record`` instead of failing the read. Timestamps are written and read
with microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schemas import CORRUPT

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    if CORRUPT in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def read_json_feed(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   multiline: bool = False) -> DataFrame:
    """Read JSON files under ``schema`` (all fields nullable); bad records keep their text."""
    return (spark.read.schema(_with_corrupt(schema))
            .option("multiLine", multiline)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .json(paths))


def read_json_array_elements(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read multi-line JSON array files element by element under ``schema``.

    A plain multi-line read marks every record of a file corrupt when one
    element has a mistyped field. Here each file's array is split into its
    elements first, so only the bad element is marked (its text in
    ``_corrupt_record``); a file that is not a JSON array gives one row with
    the whole text. Each file is still read by one task.
    """
    fields = [f for f in schema.fields if f.name != CORRUPT]
    element_schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampFormat": TIMESTAMP_FORMAT}
    files = spark.read.text(paths, wholetext=True)
    # A file that is not an array becomes its own single element, flagged inside the exploded struct:
    # no exploded row carries the whole file or the whole array alongside it.
    elements = files.select(F.from_json("value", "array<string>").alias("_a"), "value")
    items = F.when(F.col("_a").isNull(),
                   F.array(F.struct(F.lit(True).alias("not_array"), F.col("value").alias("e"))))
    items = items.otherwise(F.transform("_a", lambda x: F.struct(F.lit(False).alias("not_array"), x.alias("e"))))
    exploded = elements.select(F.explode(items).alias("_it"))
    parsed = exploded.select(F.col("_it.not_array").alias("_not_array"), F.col("_it.e").alias("_e"),
                             F.from_json("_it.e", element_schema, options).alias("_r"))
    bad = F.col("_not_array") | F.col(f"_r.{CORRUPT}").isNotNull()
    return parsed.select(*[F.when(~bad, F.col(f"_r.{f.name}")).alias(f.name) for f in fields],
                         F.when(F.col("_not_array"), F.col("_e")).otherwise(F.col(f"_r.{CORRUPT}")).alias(CORRUPT))


def _rows_a_file(df: DataFrame, files: int) -> int:
    return max(1, ceil(df.count() / files))


def write_json_lines(df: DataFrame, path: str, files: int) -> None:
    """Write one JSON object per line, split over about ``files`` compressed files, at most one more per partition.

    Each task cuts its own rows into files, so none move between tasks.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", _rows_a_file(df, files)).option("compression", "gzip")
       .option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", "true").json(path))


def write_json_arrays(df: DataFrame, path: str, files: int) -> None:
    """As ``write_json_lines``, but each file is one array of objects over several lines."""
    rows = _rows_a_file(df, files)

    def array_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One object is held back, as the last one closes its array.
        held, count = None, 0
        for batch in batches:
            lines = []
            for item in batch.column(0).to_pylist():
                if held is not None:
                    lines.append(held + "]" if count % rows == 0 else held)
                held = ("[" if count % rows == 0 else ",") + item
                count += 1
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
        yield pa.RecordBatch.from_arrays([pa.array(["[]" if held is None else held + "]"])], ["value"])

    objects = df.select(F.to_json(F.struct(*df.columns), {"timestampFormat": TIMESTAMP_FORMAT}))
    (objects.mapInArrow(array_lines, "value string").write.mode("errorifexists")
     .option("maxRecordsPerFile", rows).option("compression", "gzip").text(path))
