"""Approximate counts, quantiles, heavy hitters and repeatable sampling.

All estimates come from mergeable aggregates, so Spark computes them with
partial (map-side) aggregation and a hot key never collects its rows in one
task:

* distinct counts use DataSketches HLL sketches (``hll_sketch_agg``); with
  ``lg_k = 14`` the relative standard error is about 0.8%, so a 5% bound is more
  than six standard errors, and small sets are counted exactly (the sketch keeps
  individual hash coupons until it fills);
* quantiles use ``percentile_approx``, whose answer is always a value of the
  group with rank error at most ``1 / accuracy`` of the group size;
* heavy cards are found from exact per-card counts (partial aggregation keeps
  the shuffle to one row per card and partition);
* sampling keeps a row when a hash of its key and the seed falls below the
  fraction: the same seed gives the same sample however the data is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.operators import relational as rel
from cardlake.plans.loading import warehouse_snapshot
from cardlake.plans.lookups import with_billing_month

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000
_HASH_BUCKETS = 1 << 30


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_distinct_cards_per_branch(transactions: DataFrame) -> DataFrame:
    """Per branch: estimated distinct cards and the exact transaction count."""
    return (transactions.filter(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE")
            .agg(approx_distinct("CUST_CC_NO").alias("APPROX_CARDS"),
                 F.count(F.lit(1)).alias("TRANSACTION_COUNT")))


def approx_distinct_customers_per_month(transactions: DataFrame) -> DataFrame:
    """Per billing month: estimated distinct customers and the exact transaction count."""
    billed = with_billing_month(transactions.filter(F.col("CUST_SSN").isNotNull())).filter(F.col("YEAR").isNotNull())
    return billed.groupBy("YEAR", "MONTH").agg(approx_distinct("CUST_SSN").alias("APPROX_CUSTOMERS"),
                                                F.count(F.lit(1)).alias("TRANSACTION_COUNT"))


def approx_heavy_cards(transactions: DataFrame, share: float = 0.001) -> DataFrame:
    """Cards with more than ``share`` of all card transactions, with their counts."""
    carded = transactions.filter(F.col("CUST_CC_NO").isNotNull())
    total = carded.count()
    counts = carded.groupBy("CUST_CC_NO").agg(F.count(F.lit(1)).cast("double").alias("APPROX_COUNT"))
    return counts.filter(F.col("APPROX_COUNT") > F.lit(share * total))


def approx_value_quantiles(transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per type group: row count and approximate 50th, 90th and 99th percentile values."""
    valued = transactions.filter(F.col("TRANSACTION_VALUE").isNotNull())
    groups = rel.folded_groups(valued, "TRANSACTION_TYPE", [
        F.count(F.lit(1)).alias("ROW_COUNT"),
        F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], accuracy).alias("_q")])
    return groups.select("TRANSACTION_TYPE", "ROW_COUNT", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"),
                         F.col("_q")[2].alias("P99"))


def keep_with_probability(key: str, fraction: float, seed: int):
    """True for about ``fraction`` of rows, decided by a hash of ``key`` and ``seed`` alone."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_HASH_BUCKETS))
    return bucket < F.lit(int(round(fraction * _HASH_BUCKETS)))


def sample_transactions_by_type(transactions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample: each transaction kept independently with probability ``fraction``.

    Keeping every row with the same probability samples every type group in
    proportion (a stratified sample with equal rates), without a shuffle.
    """
    return transactions.filter(keep_with_probability("TRANSACTION_ID", fraction, seed)) \
        .select(schemas.TRANSACTION_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a feed folder


def approx_distinct_cards_per_branch_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_distinct_cards_per_branch(warehouse_snapshot(spark, feed_dir).transactions)


def approx_distinct_customers_per_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_distinct_customers_per_month(warehouse_snapshot(spark, feed_dir).transactions)


def approx_heavy_cards_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_heavy_cards(warehouse_snapshot(spark, feed_dir).transactions)


def approx_value_quantiles_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx_value_quantiles(warehouse_snapshot(spark, feed_dir).transactions)


def sample_transactions_by_type_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sample_transactions_by_type(warehouse_snapshot(spark, feed_dir).transactions)
