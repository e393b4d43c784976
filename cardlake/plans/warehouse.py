"""The whole warehouse as named tables, and a profile of every stored column."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.plans.loading import (ACCEPTED_WAREHOUSE_SQL, BRANCHES, CUSTOMERS, TRANSACTIONS, create_card_tables, feed_paths,
                                    load_card_warehouse)
from cardlake.plans.loans import ACCEPTED_LOANS_SQL, LOANS, load_loans
from cardlake.session import scratch_path
from cardlake.sources.feeds import Feeds
from cardlake.sources.tables import TableStore, register_tables

CARD_TABLES = [CUSTOMERS, BRANCHES, TRANSACTIONS]


def build_warehouse(spark: SparkSession, customer_feed: str, branch_feed: str, transaction_feed: str, responses: DataFrame,
                    warehouse: str, database: str) -> None:
    """Load all four feeds into the warehouse at ``warehouse``, whose tables SQL reads as ``database.<table>``.

    The database and its tables are created if absent. Loans come last: if a response that counts has failed, the
    card tables are loaded and readable, the loan table keeps its rows, and the error is raised.
    """
    store = TableStore(spark, warehouse)
    create_card_tables(store)
    store.create(LOANS, schemas.STORED_LOAN, key=schemas.LOAN_KEY)
    register_tables(store, database, [*CARD_TABLES, LOANS])
    load_card_warehouse(spark, customer_feed, branch_feed, transaction_feed, warehouse)
    register_tables(store, database, CARD_TABLES)
    load_loans(spark, responses, warehouse)
    register_tables(TableStore(spark, warehouse), database, [LOANS])


def _exact_text(field: T.StructField) -> Column:
    """Text that is equal for equal values only; zero has one sign."""
    value = F.col(field.name)
    return (value + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value).cast("string")


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """TABLE_NAME, COLUMN_NAME, POSITION, ROW_COUNT, NULL_COUNT and DISTINCT_COUNT of each column of ``table``.

    All columns are counted in one scan: rows turn into (column, value) pairs, which tasks add up before they are
    shuffled, so frequent values cost no more than others. An empty table has zeros.
    """
    fields = list(enumerate(table.schema.fields, 1))
    pairs = F.inline(F.array(*(F.struct(F.lit(i).alias("POSITION"), _exact_text(f).alias("value")) for i, f in fields)))
    values = table.select(pairs).groupBy("POSITION", "value").count()
    counts = values.groupBy("POSITION").agg(
        F.sum("count").alias("ROW_COUNT"), F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("NULL_COUNT"),
        F.count("value").alias("DISTINCT_COUNT"))
    columns = table.sparkSession.createDataFrame([(name, f.name.upper(), i) for i, f in fields],
                                                 "TABLE_NAME string, COLUMN_NAME string, POSITION int")
    return columns.join(counts, "POSITION", "left").fillna(0).select("TABLE_NAME", "COLUMN_NAME", *counts.columns)


def profile_tables(spark: SparkSession, database: str, tables: Sequence[str] = (*CARD_TABLES, LOANS)) -> DataFrame:
    """``profile_columns`` of each table of ``database``, read by name."""
    first, *rest = (profile_columns(spark.table(f"{database}.{name}"), name) for name in tables)
    for profile in rest:
        first = first.unionByName(profile)
    return first


def build_warehouse_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a new warehouse from the feeds and profile its tables."""
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    build_warehouse(spark, *feed_paths(feed_dir), Feeds(spark, feed_dir).loan_feed, scratch_path(spark, "warehouse"), database)
    return profile_tables(spark, database)


# Expected-result SQL (DuckDB) over the raw feed tables.

_STORED_SQL = [
    (CUSTOMERS, schemas.CUSTOMER_COLUMNS, ACCEPTED_WAREHOUSE_SQL, "customers"),
    (BRANCHES, schemas.BRANCH_COLUMNS, ACCEPTED_WAREHOUSE_SQL, "branches"),
    (TRANSACTIONS, schemas.TRANSACTION_COLUMNS, ACCEPTED_WAREHOUSE_SQL, "transactions"),
    (LOANS, schemas.LOAN_COLUMNS, ACCEPTED_LOANS_SQL, "loans"),
]


def _profile_sql(table: str, columns: Sequence[str], prefix: str, source: str) -> str:
    rows = " UNION ALL ".join(
        f"SELECT '{table}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, {i} AS POSITION, count(*) AS ROW_COUNT, "
        f"count(*) - count({c}) AS NULL_COUNT, count(DISTINCT {c}) AS DISTINCT_COUNT FROM {source}" for i, c in enumerate(columns, 1))
    return f"SELECT * FROM ({prefix} {rows})"


BUILD_WAREHOUSE_SQL = "\nUNION ALL\n".join(_profile_sql(*stored) for stored in _STORED_SQL)
