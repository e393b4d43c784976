"""Integrity checks the warehouse guarantees: keys, references and column widths.

Spark's file tables enforce none of these, so each is a DataFrame job:

* repeated keys: a partial aggregation over the key column only, then the
  (usually small) set of repeated keys is joined back, broadcast when its size
  is proven, so the fact table is not shuffled just to find duplicates;
* references: a left join to the parent's key column (nulls pass);
* widths: character lengths compared with declared widths, per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.relational import fits_broadcast, join_small


def too_wide(widths: Mapping[str, int]) -> Column:
    """True when any listed string column is longer (in characters) than its width."""
    over = F.lit(False)
    for c, w in widths.items():
        over = over | F.coalesce(F.length(c) > w, F.lit(False))
    return over


def width_violations(df: DataFrame, table: str, key: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per row and column over its width: TABLE_NAME, KEY_VALUE, COLUMN_NAME, LENGTH, WIDTH."""
    checks = F.array(*[
        F.when(F.length(c) > w, F.struct(F.lit(c).alias("COLUMN_NAME"),
                                         F.length(c).cast("int").alias("LENGTH"),
                                         F.lit(w).cast("int").alias("WIDTH")))
        for c, w in widths.items()
    ])
    return (df.select(F.lit(table).alias("TABLE_NAME"), F.col(key).cast("string").alias("KEY_VALUE"),
                      F.array_compact(checks).alias("_v"))
              .filter(F.size("_v") > 0)
              .select("TABLE_NAME", "KEY_VALUE", F.inline("_v")))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values found in more than one row, with their row counts."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
              .filter(F.col("ROW_COUNT") > 1))


def flag_keys(df: DataFrame, key: str, keys: DataFrame, keys_column: str, flag: str,
              materialize: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` is among ``keys[keys_column]`` (false for null keys).

    The key set is broadcast only when its size is proven small, otherwise the
    join shuffles. With ``materialize`` (for a derived set that is usually small
    but expensive to compute, such as repeated keys of a fact table) the set is
    checkpointed once and sized exactly; otherwise the bound is the row count
    of the key column it comes from, which costs no aggregation.
    """
    marks = keys.select(F.col(keys_column).alias("_mark_key")).distinct().withColumn(flag, F.lit(True))
    if materialize:
        marks = marks.checkpoint()
        small = fits_broadcast(marks)
    else:
        small = fits_broadcast(keys.select(keys_column))
    joined = df.join(F.broadcast(marks) if small else marks, df[key] == marks["_mark_key"], "left")
    return joined.drop("_mark_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def null_and_repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Primary-key report of one feed: TABLE_NAME, KEY_VALUE, REASON, ROW_COUNT."""
    repeated = repeated_keys(df, key).select(
        F.lit(table).alias("TABLE_NAME"), F.col(key).cast("string").alias("KEY_VALUE"),
        F.lit("repeated_key").alias("REASON"), "ROW_COUNT")
    nulls = (df.filter(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
               .filter(F.col("ROW_COUNT") > 0)
               .select(F.lit(table).alias("TABLE_NAME"), F.lit(None).cast("string").alias("KEY_VALUE"),
                       F.lit("null_key").alias("REASON"), "ROW_COUNT"))
    return repeated.unionByName(nulls)


def unknown_references(child: DataFrame, fk: str, parent_keys: DataFrame, parent_key: str,
                       id_column: str) -> DataFrame:
    """Child rows whose non-null ``fk`` names no parent: id, FK_COLUMN, FK_VALUE."""
    parents = parent_keys.select(F.col(parent_key).alias("_parent")).distinct()
    candidates = child.filter(F.col(fk).isNotNull())
    missing = join_small(candidates, parents, candidates[fk] == parents["_parent"], "left_anti")
    return missing.select(id_column, F.lit(fk).alias("FK_COLUMN"), F.col(fk).alias("FK_VALUE"))
