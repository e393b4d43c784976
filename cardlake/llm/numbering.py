"""Running totals over a whole table in a global order, without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import saved


def with_running_total(df: DataFrame, order: Sequence[Column], weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in ``order``.

    Rows are dealt to partitions by ranges of ``order``; each partition adds what
    the partitions before it hold in total, a table of one row per partition.
    """
    parts = saved(df.withColumn("_weight", weight).repartitionByRange(*order)
                  .withColumn("_part", F.spark_partition_id()), "ranges")
    totals = parts.groupBy("_part").agg(F.sum("_weight").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum("_weight").over(within), F.lit(0)) + F.col("_offset")
    return parts.join(offsets, "_part").withColumn(name, running).drop("_part", "_weight", "_offset")
