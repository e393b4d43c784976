"""What changes over time do to the business: branch closures, transactions that arrive
late, and customers who stay or leave.

Each report scans the transactions once: they are first aggregated to a row per group
and month (and customer where customers are counted), and all further steps work on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.operators import cleaning
from cardlake.operators import relational as rel
from cardlake.plans.loading import ACCEPTED_WAREHOUSE_SQL, MONEY_SUM_SQL, Warehouse, warehouse_snapshot
from cardlake.plans.lookups import _BILLED_SQL, with_billing_month
from cardlake.sources.feeds import Feeds

_DAY_SECONDS = 24 * 60 * 60


def branch_closure_impact(w: Warehouse, closures: DataFrame) -> DataFrame:
    """Transactions, customers and value of each closed branch, per billing month and in all.

    The row for all of a branch's transactions has no YEAR and MONTH; transactions
    in no month count only there. Closed branches without transactions have zero counts.
    """
    named = closures.filter(F.col("BRANCH_CODE").isNotNull()).select("BRANCH_CODE").distinct()
    closed = rel.join_small(w.branches.select("BRANCH_CODE"), named, "BRANCH_CODE", "left_semi")
    moved = with_billing_month(rel.join_small(w.transactions, closed, "BRANCH_CODE", "left_semi"))
    per_customer = moved.groupBy("BRANCH_CODE", "YEAR", "MONTH", "CUST_SSN").agg(
        F.count(F.lit(1)).alias("_n"), *money.partial_sums("TRANSACTION_VALUE"))
    branch, year, month = (F.col(c) for c in ("BRANCH_CODE", "YEAR", "MONTH"))
    totals = per_customer.groupingSets([[branch, year, month], [branch]], branch, year, month).agg(
        F.grouping_id().alias("_level"), F.sum("_n").alias("TRANSACTION_COUNT"),
        F.count_distinct("CUST_SSN").alias("CUSTOMER_COUNT"), money.summed().alias("TOTAL_VALUE"))
    shown = totals.filter((F.col("_level") > 0) | F.col("YEAR").isNotNull())
    return closed.join(shown, "BRANCH_CODE", "left").select(
        "BRANCH_CODE", "YEAR", "MONTH", F.coalesce("TRANSACTION_COUNT", F.lit(0)).alias("TRANSACTION_COUNT"),
        F.coalesce("CUSTOMER_COUNT", F.lit(0)).alias("CUSTOMER_COUNT"), "TOTAL_VALUE")


def late_transactions(card_transactions: DataFrame) -> DataFrame:
    """TRANSACTION_ID of the feed rows received after the end (UTC) of the month they are billed in.

    Comparing year and month of the two dates as numbers leaves few rows; only of these is the date checked.
    """
    rows = cleaning.clean_transactions(card_transactions, extra=["RECEIVED_AT"])
    received = F.date_from_unix_date(F.floor(F.unix_seconds("RECEIVED_AT") / _DAY_SECONDS).cast("int"))
    earlier = F.substring("TIME_ID", 1, 6).try_cast("int") < F.year(received) * 100 + F.month(received)
    return with_billing_month(rows.filter(earlier)).filter(F.col("YEAR").isNotNull()).select("TRANSACTION_ID")


def late_arrival_restatements(transactions: DataFrame, late: DataFrame) -> DataFrame:
    """How far late transactions changed each card's monthly bill after the month had ended.

    ``late`` holds their TRANSACTION_IDs, each once. Only bills with a late transaction are shown.
    """
    billed = with_billing_month(transactions.filter(F.col("CUST_CC_NO").isNotNull())).filter(F.col("YEAR").isNotNull())
    marked = rel.join_small(billed, late.withColumn("_late", F.lit(True)), "TRANSACTION_ID", "left")
    value = F.col("TRANSACTION_VALUE")
    bills = marked.groupBy("CUST_CC_NO", "YEAR", "MONTH").agg(
        F.count("_late").alias("LATE_COUNT"),
        money.money_sum(F.when(F.col("_late").isNull(), value)).alias("BILL_AT_MONTH_END"),
        money.money_sum(F.when(F.col("_late"), value)).alias("BILL_CHANGE"),
        money.money_sum(value).alias("BILL_NOW"))
    return bills.filter(F.col("LATE_COUNT") > 0)


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Customers by the month of their first transaction: how many are active in each later month, and their spending."""
    billed = with_billing_month(transactions.filter(F.col("CUST_SSN").isNotNull())).filter(F.col("YEAR").isNotNull())
    active = billed.groupBy("CUST_SSN", (F.col("YEAR") * 12 + F.col("MONTH") - 1).alias("_month")).agg(
        *money.partial_sums("TRANSACTION_VALUE"))
    # A customer has one row per month here, so the window is bounded by the calendar.
    placed = active.withColumn("_first", F.min("_month").over(Window.partitionBy("CUST_SSN")))
    cohorts = placed.groupBy("_first", (F.col("_month") - F.col("_first")).alias("MONTHS_SINCE")).agg(
        F.count(F.lit(1)).alias("ACTIVE_CUSTOMERS"), money.summed().alias("TOTAL_VALUE"))
    # Everybody is active in the month that starts their cohort.
    size = F.max("ACTIVE_CUSTOMERS").over(Window.partitionBy("_first"))
    return cohorts.withColumn("COHORT_SIZE", size).select(
        F.floor(F.col("_first") / 12).cast("int").alias("COHORT_YEAR"),
        (F.col("_first") % 12 + 1).cast("int").alias("COHORT_MONTH"), "MONTHS_SINCE", "COHORT_SIZE", "ACTIVE_CUSTOMERS",
        (F.col("ACTIVE_CUSTOMERS") / F.col("COHORT_SIZE") * 100).alias("RETENTION_PCT"), "TOTAL_VALUE")


# ---------------------------------------------------------------------------
# Jobs over a feed folder


def branch_closure_impact_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return branch_closure_impact(warehouse_snapshot(spark, feed_dir), Feeds(spark, feed_dir).account_closures)


def late_arrival_restatements_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Over the loaded transactions; a loaded id has a single feed row, which tells when it arrived."""
    return late_arrival_restatements(warehouse_snapshot(spark, feed_dir).transactions,
                                     late_transactions(Feeds(spark, feed_dir).card_transactions))


def customer_retention_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return customer_retention(warehouse_snapshot(spark, feed_dir).transactions)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the raw feed tables.

_MONEY = MONEY_SUM_SQL.format(v="TRANSACTION_VALUE")

BRANCH_CLOSURE_IMPACT_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + f"""
, closed AS (SELECT BRANCH_CODE FROM branches WHERE BRANCH_CODE IN (SELECT BRANCH_CODE FROM account_closures)),
moved AS (SELECT * FROM billed WHERE BRANCH_CODE IN (SELECT BRANCH_CODE FROM closed))
SELECT BRANCH_CODE, YEAR, MONTH, count(*) AS TRANSACTION_COUNT, count(DISTINCT CUST_SSN) AS CUSTOMER_COUNT,
       {_MONEY} AS TOTAL_VALUE
FROM moved WHERE YEAR IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT c.BRANCH_CODE, NULL, NULL, count(m.TRANSACTION_ID), count(DISTINCT m.CUST_SSN), {_MONEY}
FROM closed c LEFT JOIN moved m ON m.BRANCH_CODE = c.BRANCH_CODE GROUP BY 1
"""

LATE_ARRIVAL_RESTATEMENTS_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + f"""
, marked AS (
  SELECT b.*, epoch_us(f.RECEIVED_AT) >= epoch_us(CAST(make_date(b.YEAR, b.MONTH, 1) + INTERVAL 1 MONTH AS TIMESTAMP))
           AS late
  FROM billed b JOIN card_transactions f ON f.TRANSACTION_ID = b.TRANSACTION_ID
  WHERE b.CUST_CC_NO IS NOT NULL AND b.YEAR IS NOT NULL)
SELECT CUST_CC_NO, YEAR, MONTH, count(*) FILTER (WHERE late) AS LATE_COUNT,
       {MONEY_SUM_SQL.format(v='CASE WHEN NOT late THEN TRANSACTION_VALUE END')} AS BILL_AT_MONTH_END,
       {MONEY_SUM_SQL.format(v='CASE WHEN late THEN TRANSACTION_VALUE END')} AS BILL_CHANGE, {_MONEY} AS BILL_NOW
FROM marked GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE late) > 0
"""

CUSTOMER_RETENTION_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + f"""
, t AS (SELECT *, YEAR * 12 + MONTH - 1 AS place FROM billed WHERE CUST_SSN IS NOT NULL AND YEAR IS NOT NULL),
firsts AS (SELECT CUST_SSN, min(place) AS f FROM t GROUP BY 1),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY 1)
SELECT CAST(f // 12 AS INTEGER) AS COHORT_YEAR, CAST(f % 12 + 1 AS INTEGER) AS COHORT_MONTH, place - f AS MONTHS_SINCE,
       any_value(n) AS COHORT_SIZE, count(DISTINCT CUST_SSN) AS ACTIVE_CUSTOMERS,
       count(DISTINCT CUST_SSN) / any_value(n) * 100 AS RETENTION_PCT, {_MONEY} AS TOTAL_VALUE
FROM t JOIN firsts USING (CUST_SSN) JOIN sizes USING (f) GROUP BY f, place
"""
