"""Lookups and billing: the command-line queries of the card warehouse, as table jobs.

A lookup takes its parameters as arguments and returns a lazy DataFrame. Digit
strings (ZIP, card, dates) are compared in binary, so their filters reach the
Parquet scan; names compare ignoring case and accents. Billing periods are
checked first: a refused period gives no rows and no error.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import dates, money, text
from cardlake.operators import relational as rel
from cardlake.plans.loading import ACCEPTED_WAREHOUSE_SQL, CENTS_SQL, FOLD_SQL, MONEY_SUM_SQL, Warehouse, warehouse_snapshot
from cardlake.plans.loans import ACCEPTED_LOANS_SQL, loans_snapshot
from cardlake.sources.feeds import Feeds

LISTING_COLUMNS = ["TRANSACTION_ID", "TIME_ID", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "CUST_CC_NO", "BRANCH_CODE"]


def _empty_like(df: DataFrame) -> DataFrame:
    return df.filter(F.lit(False))


def _period_ok(month: int, year: int, current_year: int) -> bool:
    return 1 <= month <= 12 and 1 <= year <= current_year


def _bounds(month: int, year: int) -> tuple[str, str]:
    leap = (year % 4 == 0 and year % 100 != 0) or year % 400 == 0
    days = 29 if month == 2 and leap else 28 if month == 2 else 30 if month in (4, 6, 9, 11) else 31
    return f"{year:04d}{month:02d}01", f"{year:04d}{month:02d}{days:02d}"


def month_bounds(periods: DataFrame, current_year: int | None = None) -> DataFrame:
    """FIRST_DAY and LAST_DAY (yyyyMMdd) of each distinct requested period; nulls when refused."""
    current_year = dates.clock_year() if current_year is None else current_year
    distinct = periods.select("year", "month").distinct()
    lo, hi = dates.period_bounds("year", "month", current_year)
    return distinct.select("year", "month", lo.alias("FIRST_DAY"), hi.alias("LAST_DAY"))


def with_billing_month(transactions: DataFrame, current_year: int | None = None) -> DataFrame:
    """Adds YEAR and MONTH of the billing month (null when the date is in no month)."""
    current_year = dates.clock_year() if current_year is None else current_year
    y, m = dates.billing_year_month("TIME_ID", current_year)
    return transactions.withColumns({"YEAR": y, "MONTH": m})


def monthly_bill(transactions: DataFrame, cc: str, month: int, year: int,
                 current_year: int | None = None) -> DataFrame:
    """One card's total for one month: CUST_CC_NO, MONTHLY_BILL; no row when it has no activity."""
    current_year = dates.clock_year() if current_year is None else current_year
    if not _period_ok(month, year, current_year):
        return _empty_like(transactions.select("CUST_CC_NO", F.lit(None).cast("double").alias("MONTHLY_BILL")))
    if cc is None or not re.fullmatch(r"[0-9]{16}", cc, flags=re.ASCII):
        raise ValueError(f"card number must be 16 digits: {cc!r}")
    lo, hi = _bounds(month, year)
    rows = transactions.filter((F.col("CUST_CC_NO") == cc) & F.col("TIME_ID").between(lo, hi))
    return rows.groupBy("CUST_CC_NO").agg(money.money_sum("TRANSACTION_VALUE").alias("MONTHLY_BILL"))


def monthly_bills_all_cards(transactions: DataFrame, current_year: int | None = None) -> DataFrame:
    """Every card's bill for every month it has transactions."""
    billed = with_billing_month(transactions.filter(F.col("CUST_CC_NO").isNotNull()), current_year)
    return (billed.filter(F.col("YEAR").isNotNull())
                  .groupBy("CUST_CC_NO", "YEAR", "MONTH")
                  .agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
                       money.money_sum("TRANSACTION_VALUE").alias("MONTHLY_BILL")))


def top_cards_per_month(bills: DataFrame, k: int = 10) -> DataFrame:
    """Per year and month, the k cards with the highest bill."""
    ranked = rel.top_k_per_group(bills.filter(F.col("MONTHLY_BILL").isNotNull()), k, ["YEAR", "MONTH"],
                                 [F.desc("MONTHLY_BILL"), F.asc("CUST_CC_NO")])
    return ranked.select("YEAR", "MONTH", F.col("RANK").cast("int").alias("RANK"), "CUST_CC_NO", "MONTHLY_BILL")


def running_card_balance(transactions: DataFrame, current_year: int | None = None) -> DataFrame:
    """Running total of each card's charges within each billing month, transaction by transaction.

    Ordered by TIME_ID then TRANSACTION_ID. To keep a busy card-month from
    landing in one task, running sums are taken within each card and day, and
    each day adds the total of the month's earlier days (a prefix over at most
    31 day totals per card-month), joined on the same keys the day windows are
    partitioned by.
    """
    billed = (with_billing_month(transactions.filter(F.col("CUST_CC_NO").isNotNull()), current_year)
              .filter(F.col("YEAR").isNotNull())
              .withColumn("_cents", money.cents("TRANSACTION_VALUE")))
    day = ["CUST_CC_NO", "YEAR", "MONTH", "TIME_ID"]
    within_day = (Window.partitionBy(*day).orderBy("TRANSACTION_ID")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = billed.withColumn("_day_running", F.sum("_cents").over(within_day))
    day_totals = billed.groupBy(*day).agg(F.sum("_cents").alias("_day_total"))
    earlier_days = (Window.partitionBy("CUST_CC_NO", "YEAR", "MONTH").orderBy("TIME_ID")
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = day_totals.select(*day, F.sum("_day_total").over(earlier_days).alias("_before"))
    zero = F.lit(0).cast("long")
    running = F.coalesce(F.col("_before"), zero) + F.coalesce(F.col("_day_running"), zero)
    return local.join(offsets, day).select("TRANSACTION_ID", "CUST_CC_NO", "TIME_ID", "TRANSACTION_VALUE",
                                           money.amount(running).alias("RUNNING_TOTAL"))


def dormant_cards(transactions: DataFrame, cutoff: str = "20180701", current_year: int | None = None) -> DataFrame:
    """Cards whose last billed transaction date is before ``cutoff`` (yyyyMMdd text)."""
    billed = with_billing_month(transactions.filter(F.col("CUST_CC_NO").isNotNull()), current_year) \
        .filter(F.col("YEAR").isNotNull())
    last = rel.date_text_extremes(billed, ["CUST_CC_NO"], "TIME_ID", "_first", "LAST_TIME_ID",
                                  [F.count(F.lit(1)).alias("TRANSACTION_COUNT")])
    return last.filter(F.col("LAST_TIME_ID") < cutoff).select("CUST_CC_NO", "LAST_TIME_ID", "TRANSACTION_COUNT")


def identity_filter(customers: DataFrame, first: str, last: str, last4: str) -> DataFrame:
    """Customers whose names equal ``first`` and ``last`` ignoring case and accents and whose
    SSN ends in ``last4`` exactly; namesakes all match."""
    return customers.filter(text.blind_equals("FIRST_NAME", first) & text.blind_equals("LAST_NAME", last)
                            & (text.last4("SSN") == F.lit(last4)))


def customer_lookup(customers: DataFrame, first: str, last: str, last4: str) -> DataFrame:
    """Every stored customer with the given identity, all stored columns."""
    return identity_filter(customers, first, last, last4)


def _listing(rows: DataFrame) -> DataFrame:
    return rows.select(LISTING_COLUMNS).orderBy(F.desc("TIME_ID"), F.asc("TRANSACTION_ID"))


def transactions_by_zip(w: Warehouse, zip_code: str, month: int, year: int,
                        current_year: int | None = None) -> DataFrame:
    """One month's transactions of customers living in ``zip_code``, newest first."""
    current_year = dates.clock_year() if current_year is None else current_year
    if not _period_ok(month, year, current_year):
        return _empty_like(w.transactions.select(LISTING_COLUMNS))
    lo, hi = _bounds(month, year)
    residents = w.customers.filter(F.col("CUST_ZIP") == zip_code).select(F.col("SSN").alias("_ssn"))
    month_rows = w.transactions.filter(F.col("TIME_ID").between(lo, hi))
    return _listing(rel.join_small(month_rows, residents, F.col("CUST_SSN") == F.col("_ssn"), "left_semi"))


def transactions_between(w: Warehouse, first: str, last: str, last4: str, date1: str, date2: str) -> DataFrame:
    """A customer's transactions with date1 <= TIME_ID <= date2 as text, newest first."""
    matches = identity_filter(w.customers, first, last, last4).select(F.col("SSN").alias("_ssn"))
    rows = w.transactions.filter(F.col("TIME_ID").between(date1, date2))
    return _listing(rel.join_small(rows, matches, F.col("CUST_SSN") == F.col("_ssn"), "left_semi"))


def sql_query(w: Warehouse, sql: str, args: dict | None = None, loans: DataFrame | None = None) -> DataFrame:
    """Run caller-supplied Spark SQL with bound named parameters over the warehouse tables.

    The tables are registered as temporary views ``customers``, ``branches``,
    ``transactions`` and, when given, ``loan_applications``; values bind through
    ``args`` (``:name`` markers), never by pasting text into the statement.
    """
    tables = {"customers": w.customers, "branches": w.branches, "transactions": w.transactions}
    if loans is not None:
        tables["loan_applications"] = loans
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return w.customers.sparkSession.sql(sql, args=args or {})


# ---------------------------------------------------------------------------
# Parameters of the registered lookups, derived from the loaded data so that the
# lookups return rows at every scale (one row each reaches the driver).


def sample_identity(w: Warehouse) -> tuple[str, str, str]:
    """The identity of the customer with the smallest SSN, in the case a user might type it."""
    row = (w.customers.filter(F.col("FIRST_NAME").isNotNull() & F.col("LAST_NAME").isNotNull())
           .orderBy("SSN").select(F.lower("FIRST_NAME"), F.upper("LAST_NAME"), text.last4("SSN")).first())
    return row[0], row[1], row[2]


def sample_card_month(w: Warehouse, current_year: int | None = None) -> tuple[str, int, int]:
    """Card, month and year of the first billed transaction with a well-formed card."""
    billed = with_billing_month(w.transactions.filter(F.col("CUST_CC_NO").rlike(r"\A[0-9]{16}\z")), current_year)
    row = billed.filter(F.col("YEAR").isNotNull()).orderBy("TRANSACTION_ID") \
        .select("CUST_CC_NO", "MONTH", "YEAR").first()
    return row[0], int(row[1]), int(row[2])


def sample_zip(w: Warehouse, month: int = 5, year: int = 2018) -> str:
    """ZIP of the customer behind the earliest transaction of a month."""
    lo, hi = _bounds(month, year)
    rows = w.transactions.filter(F.col("TIME_ID").between(lo, hi)).select("TIME_ID", "TRANSACTION_ID", "CUST_SSN")
    residents = w.customers.filter(F.col("CUST_ZIP").isNotNull()).select("SSN", "CUST_ZIP")
    row = rows.join(residents, F.col("CUST_SSN") == F.col("SSN")).orderBy("TIME_ID", "TRANSACTION_ID") \
        .select("CUST_ZIP").first()
    return row[0]


def customer_lookup_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_snapshot(spark, feed_dir)
    return customer_lookup(w.customers, *sample_identity(w))


def transactions_by_zip_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_snapshot(spark, feed_dir)
    return transactions_by_zip(w, sample_zip(w, 5, 2018), 5, 2018)


def transactions_between_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_snapshot(spark, feed_dir)
    return transactions_between(w, *sample_identity(w), "20170601", "20180531")


def monthly_bill_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_snapshot(spark, feed_dir)
    cc, month, year = sample_card_month(w)
    return monthly_bill(w.transactions, cc, month, year)


def month_bounds_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return month_bounds(Feeds(spark, feed_dir).billing_periods)


def monthly_bills_all_cards_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_bills_all_cards(warehouse_snapshot(spark, feed_dir).transactions)


def top_cards_per_month_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return top_cards_per_month(monthly_bills_all_cards(warehouse_snapshot(spark, feed_dir).transactions))


def running_card_balance_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return running_card_balance(warehouse_snapshot(spark, feed_dir).transactions)


def dormant_cards_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dormant_cards(warehouse_snapshot(spark, feed_dir).transactions)


# Example statement of the SQL job: transactions per customer state in a period, beside all approved loans.
STATE_ACTIVITY_STATEMENT = """
SELECT c.CUST_STATE, count(*) AS TRANSACTION_COUNT,
       (SELECT count(*) FROM loan_applications WHERE APPLICATION_STATUS = 'Y') AS APPROVED_LOANS
FROM transactions t JOIN customers c ON t.CUST_SSN = c.SSN
WHERE t.TIME_ID BETWEEN :lo AND :hi
GROUP BY c.CUST_STATE
"""


def sql_query_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sql_query(warehouse_snapshot(spark, feed_dir), STATE_ACTIVITY_STATEMENT,
                     {"lo": "20180101", "hi": "20180630"}, loans_snapshot(spark, feed_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the raw feed tables.

_BILLED_SQL = """
, billed AS (
  SELECT *, CASE WHEN TIME_ID BETWEEN lo AND hi THEN y END AS YEAR, CASE WHEN TIME_ID BETWEEN lo AND hi THEN m END AS MONTH
  FROM (SELECT *, lpad(CAST(y AS VARCHAR), 4, '0') || lpad(CAST(m AS VARCHAR), 2, '0') || '01' AS lo,
               lpad(CAST(y AS VARCHAR), 4, '0') || lpad(CAST(m AS VARCHAR), 2, '0') ||
               CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN '29' ELSE '28' END
                    WHEN m IN (4, 6, 9, 11) THEN '30' ELSE '31' END AS hi
        FROM (SELECT *, CASE WHEN yy BETWEEN 1 AND year(current_date) AND mm BETWEEN 1 AND 12 THEN yy END AS y,
                        CASE WHEN yy BETWEEN 1 AND year(current_date) AND mm BETWEEN 1 AND 12 THEN mm END AS m
              FROM (SELECT *, TRY_CAST(substr(TIME_ID, 1, 4) AS INTEGER) AS yy,
                              TRY_CAST(substr(TIME_ID, 5, 2) AS INTEGER) AS mm FROM transactions))))
"""

MONTH_BOUNDS_SQL = """
SELECT year, month,
  CASE WHEN month BETWEEN 1 AND 12 AND year BETWEEN 1 AND year(current_date)
       THEN lpad(CAST(year AS VARCHAR), 4, '0') || lpad(CAST(month AS VARCHAR), 2, '0') || '01' END AS FIRST_DAY,
  CASE WHEN month BETWEEN 1 AND 12 AND year BETWEEN 1 AND year(current_date)
       THEN strftime(last_day(make_date(year, month, 1)), '%Y%m%d') END AS LAST_DAY
FROM (SELECT DISTINCT year, month FROM billing_periods)
"""

MONTHLY_BILLS_ALL_CARDS_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + f"""
SELECT CUST_CC_NO, YEAR, MONTH, count(*) AS TRANSACTION_COUNT,
       {MONEY_SUM_SQL.format(v='TRANSACTION_VALUE')} AS MONTHLY_BILL
FROM billed WHERE CUST_CC_NO IS NOT NULL AND YEAR IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_CARDS_PER_MONTH_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + f"""
, bills AS (SELECT CUST_CC_NO, YEAR, MONTH, {MONEY_SUM_SQL.format(v='TRANSACTION_VALUE')} AS MONTHLY_BILL
            FROM billed WHERE CUST_CC_NO IS NOT NULL AND YEAR IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY YEAR, MONTH ORDER BY MONTHLY_BILL DESC, CUST_CC_NO) AS RANK
      FROM bills WHERE MONTHLY_BILL IS NOT NULL)
SELECT YEAR, MONTH, CAST(RANK AS INTEGER) AS RANK, CUST_CC_NO, MONTHLY_BILL FROM r WHERE RANK <= 10
"""

RUNNING_CARD_BALANCE_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + """
SELECT TRANSACTION_ID, CUST_CC_NO, TIME_ID, TRANSACTION_VALUE,
       CAST(coalesce(sum({CENTS}) OVER (PARTITION BY CUST_CC_NO, YEAR, MONTH ORDER BY TIME_ID, TRANSACTION_ID
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE)
         AS RUNNING_TOTAL
FROM billed WHERE CUST_CC_NO IS NOT NULL AND YEAR IS NOT NULL
""".replace("{CENTS}", CENTS_SQL.format(v="TRANSACTION_VALUE"))

DORMANT_CARDS_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + """
SELECT CUST_CC_NO, max(TIME_ID) AS LAST_TIME_ID, count(*) AS TRANSACTION_COUNT
FROM billed WHERE CUST_CC_NO IS NOT NULL AND YEAR IS NOT NULL GROUP BY 1 HAVING max(TIME_ID) < '20180701'
"""

_IDENTITY_SQL = """
, ident AS (SELECT lower(FIRST_NAME) AS f, upper(LAST_NAME) AS l, right(SSN, 4) AS l4 FROM customers
            WHERE FIRST_NAME IS NOT NULL AND LAST_NAME IS NOT NULL ORDER BY SSN LIMIT 1),
matched AS (SELECT c.* FROM customers c, ident i
            WHERE {fold_first} = lower(strip_accents(i.f)) AND {fold_last} = lower(strip_accents(i.l))
              AND right(c.SSN, 4) = i.l4)
""".format(fold_first=FOLD_SQL.format(c="c.FIRST_NAME"), fold_last=FOLD_SQL.format(c="c.LAST_NAME"))

CUSTOMER_LOOKUP_SQL = ACCEPTED_WAREHOUSE_SQL + _IDENTITY_SQL + "SELECT * FROM matched"

TRANSACTIONS_BETWEEN_SQL = ACCEPTED_WAREHOUSE_SQL + _IDENTITY_SQL + """
SELECT TRANSACTION_ID, TIME_ID, TRANSACTION_TYPE, TRANSACTION_VALUE, CUST_CC_NO, BRANCH_CODE
FROM transactions WHERE CUST_SSN IN (SELECT SSN FROM matched) AND TIME_ID BETWEEN '20170601' AND '20180531'
ORDER BY TIME_ID DESC, TRANSACTION_ID
"""

TRANSACTIONS_BY_ZIP_SQL = ACCEPTED_WAREHOUSE_SQL + """
, z AS (SELECT c.CUST_ZIP FROM transactions t JOIN customers c ON t.CUST_SSN = c.SSN
        WHERE t.TIME_ID BETWEEN '20180501' AND '20180531' AND c.CUST_ZIP IS NOT NULL
        ORDER BY t.TIME_ID, t.TRANSACTION_ID LIMIT 1)
SELECT TRANSACTION_ID, TIME_ID, TRANSACTION_TYPE, TRANSACTION_VALUE, CUST_CC_NO, BRANCH_CODE
FROM transactions
WHERE CUST_SSN IN (SELECT SSN FROM customers WHERE CUST_ZIP = (SELECT CUST_ZIP FROM z))
  AND TIME_ID BETWEEN '20180501' AND '20180531'
ORDER BY TIME_ID DESC, TRANSACTION_ID
"""

MONTHLY_BILL_SQL = ACCEPTED_WAREHOUSE_SQL + _BILLED_SQL + f"""
, pick AS (SELECT CUST_CC_NO, YEAR, MONTH FROM billed
           WHERE regexp_full_match(CUST_CC_NO, '[0-9]{{16}}') AND YEAR IS NOT NULL ORDER BY TRANSACTION_ID LIMIT 1)
SELECT b.CUST_CC_NO, {MONEY_SUM_SQL.format(v='b.TRANSACTION_VALUE')} AS MONTHLY_BILL
FROM billed b JOIN pick p ON b.CUST_CC_NO = p.CUST_CC_NO AND b.YEAR = p.YEAR AND b.MONTH = p.MONTH
GROUP BY 1
"""

SQL_QUERY_SQL = ACCEPTED_WAREHOUSE_SQL + ACCEPTED_LOANS_SQL.replace("WITH latest", ", latest", 1) + """
SELECT c.CUST_STATE, count(*) AS TRANSACTION_COUNT,
       (SELECT count(*) FROM loans WHERE APPLICATION_STATUS = 'Y') AS APPROVED_LOANS
FROM transactions t JOIN customers c ON t.CUST_SSN = c.SSN
WHERE t.TIME_ID BETWEEN '20180101' AND '20180630'
GROUP BY c.CUST_STATE
"""
