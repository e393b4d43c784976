"""Relational databases over JDBC: parallel range-partitioned reads and key-preserving writes.

A read over a numeric key splits ``[lower, upper]`` into ``partitions`` strides,
one query per task, so a large table is read in parallel instead of by one
task. Bounds can be fetched with one pushed-down ``min``/``max`` query. Writes
append, or replace rows with ``truncate`` so the table keeps its declared
key and column widths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """(min, max) of a numeric key, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def scan_jdbc(spark: SparkSession, url: str, table: str, key: str, properties: dict,
              partitions: int = 16, lower: int | None = None, upper: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries over the numeric column ``key``."""
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, key, properties)
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
               column_types: str | None = None, batch_size: int = 10000) -> None:
    """Append to, or replace the rows of, a database table.

    ``mode='overwrite'`` truncates instead of dropping, so the table keeps its
    declared key and widths; ``column_types`` sets column types when Spark
    creates the table.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)
