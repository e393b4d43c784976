"""Merging card feeds into the warehouse, so that resends and corrections update rows.

The newest row of each key counts: an older one never replaces it, and repeating a merge
changes nothing. The tables are split by a hash of their key, so a delivery rewrites only
the parts that hold its keys, and the keys stored elsewhere are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.operators import cleaning, integrity
from cardlake.plans.loading import ACCEPTED_WAREHOUSE_SQL, BRANCHES, CARD_ORDER, CUSTOMERS, REASON, TRANSACTIONS, first_reason
from cardlake.session import saved, scratch_path
from cardlake.sources.feeds import Feeds
from cardlake.sources.tables import TableStore

#: Parts of the customer and transaction tables; a part holds about 1 GB in a table of 64 GB.
PARTS = 64
ARRIVAL = "RECEIVED_AT"
MERGED_TRANSACTION = T.StructType([*schemas.STORED_TRANSACTION.fields, T.StructField(ARRIVAL, T.TimestampType())])


def create_merge_tables(store: TableStore, parts: int = PARTS) -> None:
    """Create the three tables, empty and split by key, if they are absent. Branches stay in one part."""
    store.create(CUSTOMERS, schemas.STORED_CUSTOMER, schemas.CUSTOMER_KEY, parts)
    store.create(BRANCHES, schemas.STORED_BRANCH, schemas.BRANCH_KEY, 1)
    store.create(TRANSACTIONS, MERGED_TRANSACTION, schemas.TRANSACTION_KEY, parts)


def newest_rows(rows: DataFrame, key: str, time: str) -> DataFrame:
    """The different rows of each key's latest ``time`` (null is oldest), with their number in ``_ties``.

    Tasks drop older rows before the shuffle, so a key that is sent very often stays small. Equal rows
    are joined after it, where those of a key are together, so that no row is shuffled twice.
    """
    by_key = Window.partitionBy(key)
    latest = F.rank().over(by_key.orderBy(F.desc_nulls_last(time)))
    return (rows.withColumn("_rank", latest).filter("_rank = 1").drop("_rank").distinct()
            .withColumn("_ties", F.count(F.lit(1)).over(by_key)))


def _newer(time: str) -> Column:
    """Whether the row of ``new`` is to replace that of ``old``."""
    new, old = F.col(f"new.{time}"), F.col(f"old.{time}")
    return F.col("old").isNull() | (new > old) | (new.isNotNull() & old.isNull())


def _side_by_side(stored: DataFrame, rows: DataFrame, key: str, job: str) -> DataFrame:
    """(key, old, new): what is stored for each key and what arrived; null where there is nothing.

    The two are joined once and saved. Where nothing is stored yet, the rows stay where they are, without a copy.
    """
    if stored.isEmpty():
        return rows.select(key, F.lit(None).cast(stored.schema).alias("old"), F.struct(*stored.columns).alias("new"))
    old, new = (df.select(key, F.struct(*stored.columns).alias(name)) for df, name in ((stored, "old"), (rows, "new")))
    return saved(old.join(new, key, "full_outer"), job)


def merge_feed(store: TableStore, table: str, cleaned: DataFrame, widths: Mapping[str, int], time: str,
               parents: Mapping[str, str] | None = None) -> None:
    """Merge cleaned feed rows (with their unparseable text) into ``table``.

    ``parents`` gives for a column the table whose key it must name. Rejected rows go to
    ``_quarantine/<table>/run=<id>`` with their reason. Keys whose newest rows differ keep what is stored
    and go to ``_conflicts/<table>/run=<id>`` with the number of such rows.
    """
    key, run = store.declaration(table)[1], uuid.uuid4().hex[:12]
    reason = first_reason(("corrupt", F.col(schemas.CORRUPT).isNotNull()), ("null_key", F.col(key).isNull()),
                          ("width", integrity.too_wide(widths)))
    screened = cleaned.withColumn(REASON, reason).drop(schemas.CORRUPT)
    newest = newest_rows(screened.filter(F.col(REASON).isNull()).drop(REASON), key, time)
    unknown = []
    for column, parent in (parents or {}).items():
        newest = integrity.flag_keys(newest, column, store.read(parent), store.declaration(parent)[1], f"_{parent}")
        unknown.append((f"unknown_{'customer' if parent == CUSTOMERS else 'branch'}", F.col(column).isNotNull() & ~F.col(f"_{parent}")))
    single = F.col("_ties") == 1
    missing = first_reason(*unknown) if unknown else F.lit(None).cast("string")
    decided = saved(newest.withColumn(REASON, F.when(single, missing)), f"merge-{table}")
    columns = [c for c in screened.columns if c != REASON]

    rejected = screened.filter(F.col(REASON).isNotNull()).unionByName(decided.filter(F.col(REASON).isNotNull()).select(*columns, REASON))
    rejected.write.parquet(f"{store.root}/_quarantine/{table}/run={run}")
    rows = decided.filter(single & F.col(REASON).isNull()).select(*columns)
    parts = store.parts_of(table, rows)
    both = _side_by_side(store.read_parts(table, parts), rows, key, f"merge-{table}")
    clashing = both.filter(F.col(f"new.{time}").eqNullSafe(F.col(f"old.{time}")) & ~F.col("new").eqNullSafe(F.col("old")))
    conflicts = (decided.filter(~single).groupBy(key).agg(F.count(F.lit(1)).alias("ROWS"))
                 .unionByName(clashing.select(key, F.lit(2).cast("long").alias("ROWS"))))
    conflicts.write.parquet(f"{store.root}/_conflicts/{table}/run={run}")
    if parts:
        kept = F.when(F.col("new").isNotNull() & _newer(time), F.col("new")).otherwise(F.col("old"))
        store.write_parts(table, both.select(kept.alias("row")).select("row.*"), parts, order=CARD_ORDER if table == TRANSACTIONS else ())


def merge_card_feeds(spark: SparkSession, warehouse: str, cardholders: DataFrame, branch_offices: DataFrame,
                     card_transactions: DataFrame, parts: int = PARTS) -> DataFrame:
    """Merge the three feeds into the warehouse at ``warehouse``; returns its transactions.

    Customers and branches go first, so that transactions may name new ones. Equal rows count once. A transaction
    that names an unknown customer or branch is rejected, and what is stored under its id stays.
    """
    store = TableStore(spark, warehouse)
    create_merge_tables(store, parts)
    corrupt = [schemas.CORRUPT]
    merge_feed(store, CUSTOMERS, cleaning.clean_customers(cardholders, corrupt), schemas.CUSTOMER_WIDTHS, "LAST_UPDATED")
    merge_feed(store, BRANCHES, cleaning.clean_branches(branch_offices, corrupt), schemas.BRANCH_WIDTHS, "LAST_UPDATED")
    merge_feed(store, TRANSACTIONS, cleaning.clean_transactions(card_transactions, [ARRIVAL, *corrupt]), schemas.TRANSACTION_WIDTHS,
               ARRIVAL, {"CUST_SSN": CUSTOMERS, "BRANCH_CODE": BRANCHES})
    return store.read(TRANSACTIONS).select(schemas.TRANSACTION_COLUMNS)


def merge_card_feeds_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The transactions that a merge of the card feeds into a new warehouse stores."""
    feeds = Feeds(spark, feed_dir)
    return merge_card_feeds(spark, scratch_path(spark, "warehouse"), feeds.cardholders, feeds.branch_offices, feeds.card_transactions)


# Expected-result SQL (DuckDB) over the raw feed tables.


def _narrow_sql(widths: Mapping[str, int]) -> str:
    return " AND ".join(f"coalesce(length({c}) <= {w}, true)" for c, w in widths.items())


def _newest_sql(rows: str, key: str, time: str, widths: Mapping[str, int]) -> str:
    return f"""
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS ties FROM (
      SELECT *, rank() OVER (PARTITION BY {key} ORDER BY {time} DESC NULLS LAST) AS place FROM (
        SELECT DISTINCT * FROM {rows} WHERE _corrupt_record IS NULL AND {key} IS NOT NULL AND {_narrow_sql(widths)}))
    WHERE place = 1)
  WHERE ties = 1"""


_ARRIVED_SQL = """
  SELECT TRANSACTION_ID, YEAR || lpad(MONTH, 2, '0') || lpad(DAY, 2, '0') AS TIME_ID, CREDIT_CARD_NO AS CUST_CC_NO,
         CAST(CUST_SSN AS VARCHAR) AS CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, RECEIVED_AT, _corrupt_record
  FROM card_transactions"""

MERGED_WAREHOUSE_SQL = ACCEPTED_WAREHOUSE_SQL + f"""
, merged_customers AS ({_newest_sql("c_clean", "SSN", "LAST_UPDATED", schemas.CUSTOMER_WIDTHS)}),
merged_branches AS ({_newest_sql("b_clean", "BRANCH_CODE", "LAST_UPDATED", schemas.BRANCH_WIDTHS)}),
arrived AS ({_ARRIVED_SQL}),
merged_transactions AS (
  SELECT * FROM ({_newest_sql("arrived", "TRANSACTION_ID", "RECEIVED_AT", schemas.TRANSACTION_WIDTHS)})
  WHERE (CUST_SSN IS NULL OR CUST_SSN IN (SELECT SSN FROM merged_customers))
    AND (BRANCH_CODE IS NULL OR BRANCH_CODE IN (SELECT BRANCH_CODE FROM merged_branches)))
"""

MERGE_CARD_FEEDS_SQL = MERGED_WAREHOUSE_SQL + """
SELECT TRANSACTION_ID, TIME_ID, CUST_CC_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE FROM merged_transactions
"""
