"""Reusable relational operators: size-checked broadcast joins, case- and
accent-blind grouping, shares, cohort rates and top-k.

Design notes for large inputs:

* A join side is broadcast only after a row count proves it small; otherwise
  the join shuffles (and adaptive execution may still demote it at runtime).
* Group labels for case-blind groups are computed on aggregated rows, never by
  a second pass over the facts.
* Top-k per group uses ``row_number`` with a rank filter, which Spark plans as a
  partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at most
  k rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions import text

# Default byte budget for a broadcast side (rows x estimated row width).
BROADCAST_BYTES = 64 * 1024 * 1024


def _field_bytes(dt: T.DataType) -> int:
    if isinstance(dt, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dt, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
        return 4
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, T.DecimalType):
        return 16
    if isinstance(dt, T.StringType):
        return 32
    return 64


def estimated_row_bytes(df: DataFrame) -> int:
    """A conservative width of one row, for broadcast budgets."""
    return max(8, sum(_field_bytes(f.dataType) for f in df.schema.fields))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` provably holds at most ``max_bytes`` worth of rows.

    Counts at most ``limit + 1`` rows, so a large input stops early.
    """
    limit = max(1, max_bytes // estimated_row_bytes(df))
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven."""
    if fits_broadcast(small, max_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)


def with_group_label(df: DataFrame, column: str, label: str = "_label") -> DataFrame:
    """Add ``label``: the smallest spelling of ``column``'s case- and accent-blind group.

    The spellings are reduced to their distinct values first (a hash
    aggregation on the plain column), labelled there, and joined back on the
    exact spelling, broadcast when the dictionary is small. The facts are never
    grouped by the collated value itself, which Spark can only sort-aggregate.
    """
    spellings = df.select(F.col(column).alias("_spelling")).distinct()
    dictionary = spellings.withColumn(label, F.min("_spelling").over(Window.partitionBy(text.fold("_spelling"))))
    joined = join_small(df, dictionary, F.col(column).eqNullSafe(F.col("_spelling")), "left")
    return joined.drop("_spelling")


def folded_groups(df: DataFrame, column: str, aggs: Sequence[Column],
                  keys: Sequence[str | Column] = ()) -> DataFrame:
    """Aggregate ``df`` by ``keys`` and ``column`` compared ignoring case and accents.

    The group's label (output as ``column``) is its smallest spelling in binary
    order across the whole input, not just within one group of ``keys``. Nulls
    form one group.
    """
    labelled = with_group_label(df, column)
    return labelled.groupBy(*keys, F.col("_label").alias(column)).agg(*aggs)


def _date_text(c: str) -> Column:
    return F.lpad(F.col(c).cast("string"), 8, "0")


def date_text_extremes(df: DataFrame, keys: Sequence[str], column: str, low: str, high: str,
                       aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate ``aggs`` per ``keys`` with the smallest (``low``) and largest (``high``)
    non-null value of the text column ``column`` in binary order.

    Values of exactly eight ASCII digits (dates as ``yyyyMMdd``) order like their
    numbers, so they are aggregated as longs and the whole aggregation stays a
    hash aggregation; any other values are aggregated on their own (few rows)
    and folded in, which keeps the result exact for every text.
    """
    value = F.col(column)
    digits = value.rlike(r"\A[0-9]{8}\z")
    numeric = F.when(digits, value.cast("long"))
    main = df.groupBy(*keys).agg(F.min(numeric).alias("_lo"), F.max(numeric).alias("_hi"), *aggs)
    odd = (df.filter(value.isNotNull() & ~digits).groupBy(*keys)
           .agg(F.min(column).alias("_odd_lo"), F.max(column).alias("_odd_hi")))
    joined = join_small(main, odd, list(keys), "left")
    return (joined.withColumn(low, F.least(_date_text("_lo"), F.col("_odd_lo")))
                  .withColumn(high, F.greatest(_date_text("_hi"), F.col("_odd_hi")))
                  .drop("_lo", "_hi", "_odd_lo", "_odd_hi"))


def share_percent(count: str, partition: Sequence[str] = ()) -> Column:
    """``count`` as an unrounded percentage of its total over ``partition``."""
    return F.col(count) / F.sum(count).over(Window.partitionBy(*partition)) * 100


def cohort_rate(df: DataFrame, cohort: Column, outcome: Column) -> DataFrame:
    """One row: cohort size, rows with the outcome, and the outcome percentage (null for an empty cohort)."""
    return (df.agg(F.count_if(cohort).alias("COHORT"),
                   F.count_if(cohort & F.coalesce(outcome, F.lit(False))).alias("HITS"))
              .withColumn("PCT", F.try_divide(F.col("HITS") * 100.0, F.col("COHORT"))))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a top-k without a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, k: int, groups: Sequence[str], order: Sequence[Column],
                    rank: str = "RANK") -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``order``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def unpivot_pair(df: DataFrame, first: tuple[str, Column], second: tuple[str, Column],
                 label: str = "Status", value: str = "Percentage") -> DataFrame:
    """Two labelled rows from one aggregated row."""
    (a, va), (b, vb) = first, second
    row = df.select(va.alias("_a"), vb.alias("_b"))
    return row.select(F.inline(F.array(
        F.struct(F.lit(a).alias(label), F.col("_a").cast("double").alias(value)),
        F.struct(F.lit(b).alias(label), F.col("_b").cast("double").alias(value)),
    )))
