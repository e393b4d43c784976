"""Loading one delivery of the card feeds after another into the same warehouse.

Each delivery follows the rules of the first load. Whether a key is stored already is looked
up only in the parts of the tables where the delivery's keys belong, and accepted rows are
added as new files. Transactions whose customer or branch is missing wait in a table of their
own and are tried again with every delivery.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.operators import cleaning
from cardlake.plans.loading import (BRANCHES, CARD_ORDER, CUSTOMERS, REASON, TRANSACTIONS, stage_branches, stage_cleaned_transactions,
                                    stage_customers)
from cardlake.session import saved, scratch_path
from cardlake.sources.feeds import Feeds
from cardlake.sources.tables import APPEND, TableStore

#: Parts of the customer and transaction tables.
PARTS = 64
#: Transactions that named no known customer or branch, with the reason.
WAITING = "waiting_transactions"
WAITING_REASONS = ["unknown_customer", "unknown_branch"]
WAITING_SCHEMA = T.StructType([*schemas.STORED_TRANSACTION.fields, T.StructField(REASON, T.StringType())])


def _stored_keys(store: TableStore, table: str, keys: DataFrame, column: str) -> DataFrame:
    """Stored keys of the parts where the values of ``keys[column]`` belong."""
    key = store.declaration(table)[1]
    return store.read_parts(table, store.parts_of(table, keys.select(F.col(column).alias(key)))).select(key)


def _settled(store: TableStore, table: str, staged: DataFrame, columns: Sequence[str], run: str) -> DataFrame:
    """Add the accepted rows to ``table`` and quarantine those that never become acceptable; returns all decisions."""
    decided = saved(staged, f"delivery-{table}")
    lost = F.col(REASON).isNotNull() & ~F.col(REASON).isin(WAITING_REASONS)
    decided.filter(lost).select(*columns, REASON).write.parquet(f"{store.root}/_quarantine/{table}/run={run}")
    accepted = decided.filter(F.col(REASON).isNull()).select(*columns)
    parts = store.parts_of(table, accepted)
    if parts:
        store.write_parts(table, accepted, parts, APPEND, CARD_ORDER if table == TRANSACTIONS else ())
    return decided


def load_delivery(spark: SparkSession, warehouse: str, cardholders: DataFrame, branch_offices: DataFrame,
                  card_transactions: DataFrame, parts: int = PARTS) -> DataFrame:
    """Load one delivery into the warehouse at ``warehouse``, creating its tables if absent.

    Returns the transactions that it stored; RETRIED tells those that had waited. A waiting and a new transaction
    with the same id are repeats, so neither is stored. Rows rejected for good go to ``_quarantine/<table>/run=<id>``
    with their reason, and the table of waiting transactions gets a version with those that still wait.
    """
    store, run = TableStore(spark, warehouse), uuid.uuid4().hex[:12]
    store.create(CUSTOMERS, schemas.STORED_CUSTOMER, schemas.CUSTOMER_KEY, parts)
    store.create(BRANCHES, schemas.STORED_BRANCH, schemas.BRANCH_KEY, 1)
    store.create(TRANSACTIONS, schemas.STORED_TRANSACTION, schemas.TRANSACTION_KEY, parts)
    store.create(WAITING, WAITING_SCHEMA, schemas.TRANSACTION_KEY)

    known = _stored_keys(store, CUSTOMERS, cardholders.select(F.col("SSN").cast("string").alias("SSN")), "SSN")
    _settled(store, CUSTOMERS, stage_customers(cardholders, known), schemas.CUSTOMER_COLUMNS, run)
    known = _stored_keys(store, BRANCHES, branch_offices, "BRANCH_CODE")
    _settled(store, BRANCHES, stage_branches(branch_offices, known), schemas.BRANCH_COLUMNS, run)

    new = cleaning.clean_transactions(card_transactions, extra=[schemas.CORRUPT]).withColumn("RETRIED", F.lit(False))
    waiting = store.read(WAITING).drop(REASON).withColumns({schemas.CORRUPT: F.lit(None).cast("string"), "RETRIED": F.lit(True)})
    arrived = new.unionByName(waiting)
    staged = stage_cleaned_transactions(
        arrived, _stored_keys(store, CUSTOMERS, arrived, "CUST_SSN"), store.read(BRANCHES),
        _stored_keys(store, TRANSACTIONS, arrived, schemas.TRANSACTION_KEY), ["RETRIED"])
    decided = _settled(store, TRANSACTIONS, staged, schemas.TRANSACTION_COLUMNS, run)
    # Last, so that a run that stops before loses no waiting transaction.
    store.write_version(WAITING, decided.filter(F.col(REASON).isin(WAITING_REASONS)))
    return decided.filter(F.col(REASON).isNull()).select(*schemas.TRANSACTION_COLUMNS, "RETRIED")


def incremental_card_load_job(spark: SparkSession, feed_dir: str, cutoff: _dt.datetime = _dt.datetime(2018, 7, 1)) -> DataFrame:
    """Load what the feeds held before ``cutoff`` (UTC), then the rest as a second delivery; what the second one stores.

    All branches come first, as do customers without a time.
    """
    feeds, warehouse = Feeds(spark, feed_dir), scratch_path(spark, "warehouse")

    def before(time: str, missing: bool) -> Column:
        return F.coalesce(F.col(time) < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp"), F.lit(missing))

    early_customer, early_transaction = before("LAST_UPDATED", True), before("RECEIVED_AT", False)
    load_delivery(spark, warehouse, feeds.cardholders.filter(early_customer), feeds.branch_offices,
                  feeds.card_transactions.filter(early_transaction))
    return load_delivery(spark, warehouse, feeds.cardholders.filter(~early_customer), feeds.branch_offices.limit(0),
                         feeds.card_transactions.filter(~early_transaction))
