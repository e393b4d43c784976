"""Loading the card warehouse: clean the three card feeds, check keys, widths and
references, load the good rows, quarantine the rest with a reason.

``stage_card_load`` builds the whole decision as one lazy plan: every feed row
gets the first rejection reason that applies, in this order:

``corrupt`` (unparseable record), ``null_key``, ``repeated_key`` (the key occurs
in more than one non-null-key row of the same feed; every copy is rejected, so
the outcome does not depend on row order), ``width`` (a string over its declared
width), ``stored_key`` (the key is already in the warehouse), and, for
transactions, ``unknown_customer`` and ``unknown_branch`` (a non-null reference
to no loaded or stored parent). Rows without a reason are loaded.

``accepted_warehouse`` gives the tables a load into an empty warehouse would
store; most reports are defined over exactly those rows. ``load_card_warehouse``
performs the load into versioned table folders and can be re-run safely: a
second run loads nothing and rejects the stored rows as ``stored_key``; a run
that stopped part-way resumes without duplicating rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.operators import cleaning, integrity
from cardlake.session import scratch_path, small_splits
from cardlake.sources.feeds import Feeds
from cardlake.sources.json_files import read_json_array_elements, read_json_feed
from cardlake.sources.tables import TableStore

CUSTOMERS, BRANCHES, TRANSACTIONS = "customers", "branches", "transactions"
REASON = "REASON"

# Stored transaction files are sorted by card, then date, within each file (a local sort, no shuffle),
# so Parquet row-group statistics let card lookups skip most of each file.
CARD_ORDER = ("CUST_CC_NO", "TIME_ID")

# Rejection reasons in the order they are tested.
REASONS = ["corrupt", "null_key", "repeated_key", "width", "stored_key", "unknown_customer", "unknown_branch"]


@dataclass(frozen=True)
class Warehouse:
    """The three card tables in their stored layouts."""

    customers: DataFrame
    branches: DataFrame
    transactions: DataFrame


@dataclass(frozen=True)
class StagedLoad:
    """Cleaned feed rows with their rejection ``REASON`` (null when loaded)."""

    customers: DataFrame
    branches: DataFrame
    transactions: DataFrame

    def accepted(self) -> Warehouse:
        return Warehouse(
            self.customers.filter(F.col(REASON).isNull()).select(schemas.CUSTOMER_COLUMNS),
            self.branches.filter(F.col(REASON).isNull()).select(schemas.BRANCH_COLUMNS),
            self.transactions.filter(F.col(REASON).isNull()).select(schemas.TRANSACTION_COLUMNS),
        )


def first_reason(*checks: tuple[str, Column]) -> Column:
    """The name of the first check that holds, else null."""
    expr = None
    for name, test in checks:
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def _staged(cleaned: DataFrame, key: str, widths: dict[str, int], stored_keys: DataFrame | None,
            columns: list[str], more: list[tuple[str, Column]] = ()) -> DataFrame:
    flagged = integrity.flag_keys(cleaned, key, integrity.repeated_keys(cleaned, key), key, "_repeated",
                                  materialize=True)
    checks = [
        ("corrupt", F.col(schemas.CORRUPT).isNotNull()),
        ("null_key", F.col(key).isNull()),
        ("repeated_key", F.col("_repeated")),
        ("width", integrity.too_wide(widths)),
    ]
    if stored_keys is not None:
        flagged = integrity.flag_keys(flagged, key, stored_keys, key, "_stored")
        checks.append(("stored_key", F.col("_stored")))
    return flagged.select(*columns, first_reason(*checks, *more).alias(REASON))


def stage_customers(cardholders: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """Cleaned customer rows with their rejection reason."""
    cleaned = cleaning.clean_customers(cardholders, extra=[schemas.CORRUPT])
    return _staged(cleaned, schemas.CUSTOMER_KEY, schemas.CUSTOMER_WIDTHS, stored_keys, schemas.CUSTOMER_COLUMNS)


def stage_branches(branch_offices: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """Cleaned branch rows with their rejection reason."""
    cleaned = cleaning.clean_branches(branch_offices, extra=[schemas.CORRUPT])
    return _staged(cleaned, schemas.BRANCH_KEY, schemas.BRANCH_WIDTHS, stored_keys, schemas.BRANCH_COLUMNS)


def stage_transactions(card_transactions: DataFrame, customer_keys: DataFrame, branch_keys: DataFrame,
                       stored_keys: DataFrame | None = None) -> DataFrame:
    """Cleaned transaction rows with their rejection reason; references are checked
    against ``customer_keys.SSN`` and ``branch_keys.BRANCH_CODE``."""
    return stage_cleaned_transactions(cleaning.clean_transactions(card_transactions, extra=[schemas.CORRUPT]),
                                      customer_keys, branch_keys, stored_keys)


def stage_cleaned_transactions(cleaned: DataFrame, customer_keys: DataFrame, branch_keys: DataFrame,
                               stored_keys: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """As ``stage_transactions``, from rows in the stored layout; further columns named by ``extra`` stay."""
    cleaned = integrity.flag_keys(cleaned, "BRANCH_CODE", branch_keys, schemas.BRANCH_KEY, "_branch_ok")
    cleaned = integrity.flag_keys(cleaned, "CUST_SSN", customer_keys, schemas.CUSTOMER_KEY, "_customer_ok")
    more = [
        ("unknown_customer", F.col("CUST_SSN").isNotNull() & ~F.col("_customer_ok")),
        ("unknown_branch", F.col("BRANCH_CODE").isNotNull() & ~F.col("_branch_ok")),
    ]
    return _staged(cleaned, schemas.TRANSACTION_KEY, schemas.TRANSACTION_WIDTHS, stored_keys,
                   [*schemas.TRANSACTION_COLUMNS, *extra], more)


def _loaded_keys(staged: DataFrame, key: str) -> DataFrame:
    return staged.filter(F.col(REASON).isNull()).select(key)


def stage_card_load(cardholders: DataFrame, branch_offices: DataFrame, card_transactions: DataFrame,
                    stored: Warehouse | None = None) -> StagedLoad:
    """Decide, for every feed row, whether it is loaded or why it is rejected.

    ``stored`` is the warehouse's current content (None for an empty warehouse).
    References are checked against the parents loaded by this run plus the
    stored ones.
    """
    if stored is None:
        customers = stage_customers(cardholders)
        branches = stage_branches(branch_offices)
        transactions = stage_transactions(card_transactions, _loaded_keys(customers, schemas.CUSTOMER_KEY),
                                          _loaded_keys(branches, schemas.BRANCH_KEY))
        return StagedLoad(customers, branches, transactions)
    customers = stage_customers(cardholders, stored.customers.select(schemas.CUSTOMER_KEY))
    branches = stage_branches(branch_offices, stored.branches.select(schemas.BRANCH_KEY))
    known_customers = _loaded_keys(customers, schemas.CUSTOMER_KEY).unionByName(
        stored.customers.select(schemas.CUSTOMER_KEY))
    known_branches = _loaded_keys(branches, schemas.BRANCH_KEY).unionByName(
        stored.branches.select(schemas.BRANCH_KEY))
    transactions = stage_transactions(card_transactions, known_customers, known_branches,
                                      stored.transactions.select(schemas.TRANSACTION_KEY))
    return StagedLoad(customers, branches, transactions)


def accepted_warehouse(feeds: Feeds) -> Warehouse:
    """The tables one load of ``feeds`` into an empty warehouse stores (lazy)."""
    return stage_card_load(feeds.cardholders, feeds.branch_offices, feeds.card_transactions).accepted()


_SNAPSHOTS: dict[tuple, str] = {}


def write_accepted_warehouse(feeds: Feeds, root: str) -> Warehouse:
    """Write the tables one load of ``feeds`` into an empty warehouse stores, table by
    table (parents first, so references are checked against written parents), and
    return them read back from ``root``."""
    spark = feeds.spark
    stage_customers(feeds.cardholders).filter(F.col(REASON).isNull()).select(schemas.CUSTOMER_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{root}/{CUSTOMERS}")
    stage_branches(feeds.branch_offices).filter(F.col(REASON).isNull()).select(schemas.BRANCH_COLUMNS) \
        .write.mode("errorifexists").parquet(f"{root}/{BRANCHES}")
    customers = spark.read.parquet(f"{root}/{CUSTOMERS}")
    branches = spark.read.parquet(f"{root}/{BRANCHES}")
    with small_splits(spark):
        stage_transactions(feeds.card_transactions, customers.select(schemas.CUSTOMER_KEY),
                           branches.select(schemas.BRANCH_KEY)) \
            .filter(F.col(REASON).isNull()).select(schemas.TRANSACTION_COLUMNS) \
            .sortWithinPartitions(*CARD_ORDER) \
            .write.mode("errorifexists").parquet(f"{root}/{TRANSACTIONS}")
    return Warehouse(customers, branches, spark.read.parquet(f"{root}/{TRANSACTIONS}"))


def warehouse_snapshot(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The accepted warehouse of ``feed_dir``, loaded once per application and state of its files.

    Reports read a loaded warehouse rather than re-deciding the load for every
    query: the first call writes the accepted tables under the checkpoint root
    (which also cuts their lineage), later calls in the same application read
    them. If files were added, replaced or removed since, the feeds are loaded anew.
    """
    feeds = Feeds(spark, feed_dir)
    key = (spark.sparkContext.applicationId, feed_dir.rstrip("/"), feeds.state("cardholders", "branch_offices", "card_transactions"))
    root = _SNAPSHOTS.get(key)
    if root is None:
        root = scratch_path(spark, "accepted-warehouse")
        write_accepted_warehouse(feeds, root)
        _SNAPSHOTS[key] = root
    return Warehouse(*(spark.read.parquet(f"{root}/{t}") for t in (CUSTOMERS, BRANCHES, TRANSACTIONS)))


def load_counts(staged: StagedLoad) -> DataFrame:
    """TABLE_NAME, OUTCOME, REASON, ROW_COUNT over a staged load."""
    parts = []
    for name, df in ((CUSTOMERS, staged.customers), (BRANCHES, staged.branches),
                     (TRANSACTIONS, staged.transactions)):
        parts.append(df.groupBy(REASON).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
                       .select(F.lit(name).alias("TABLE_NAME"),
                               F.when(F.col(REASON).isNull(), "loaded").otherwise("rejected").alias("OUTCOME"),
                               REASON, "ROW_COUNT"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# The writing job


def _read_raw(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    """A feed under its declared schema: ``parquet``, ``json`` (JSON Lines) or ``json_array``
    (multi-line arrays, read element by element so a bad element is isolated)."""
    if fmt == "json":
        return read_json_feed(spark, path, schema, multiline=False)
    if fmt == "json_array":
        return read_json_array_elements(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def create_card_tables(store: TableStore) -> None:
    """Create the three card tables, empty, if they are absent."""
    store.create(CUSTOMERS, schemas.STORED_CUSTOMER, key=schemas.CUSTOMER_KEY)
    store.create(BRANCHES, schemas.STORED_BRANCH, key=schemas.BRANCH_KEY)
    store.create(TRANSACTIONS, schemas.STORED_TRANSACTION, key=schemas.TRANSACTION_KEY)


def load_card_warehouse(spark: SparkSession, customer_feed: str, branch_feed: str, transaction_feed: str,
                        warehouse: str, feed_format: str = "parquet") -> DataFrame:
    """Load the three card feeds into the warehouse at ``warehouse``.

    Customers are appended first, then branches, then transactions, so every
    stored reference has its parent. Each table's decisions are written once
    to a run folder, from which the loaded rows are appended, the rejected rows
    are quarantined under ``_quarantine/<table>/run=<id>`` with their reason,
    and the counts are read. The decisions are read back from files rather
    than cached: appending to a table re-evaluates cached plans that read it,
    which would re-decide the rows against the table they were just added to.
    Returns TABLE_NAME, OUTCOME, REASON, ROW_COUNT.
    """
    store = TableStore(spark, warehouse)
    create_card_tables(store)
    run_id = uuid.uuid4().hex[:12]
    run_dir = f"{store.root}/_runs/run={run_id}"
    raw_c = _read_raw(spark, customer_feed, schemas.RAW_CUSTOMER, feed_format)
    raw_b = _read_raw(spark, branch_feed, schemas.RAW_BRANCH, feed_format)
    raw_t = _read_raw(spark, transaction_feed, schemas.RAW_TRANSACTION, feed_format)

    def settle(name: str, staged: DataFrame, columns: list[str]) -> DataFrame:
        # Files of small splits have small row groups, which is what the sort below reads at a time.
        with small_splits(spark):
            staged.write.mode("errorifexists").parquet(f"{run_dir}/{name}")
        decided = spark.read.parquet(f"{run_dir}/{name}")
        decided.filter(F.col(REASON).isNotNull()).write.mode("errorifexists").parquet(
            f"{store.root}/_quarantine/{name}/run={run_id}")
        accepted = decided.filter(F.col(REASON).isNull()).select(columns)
        if name == TRANSACTIONS:
            accepted = accepted.sortWithinPartitions(*CARD_ORDER)
        with small_splits(spark):
            store.append(name, accepted)
        return decided

    # Each table is staged against the warehouse as it stands after its parents were loaded.
    decided_c = settle(CUSTOMERS, stage_customers(raw_c, store.read(CUSTOMERS).select(schemas.CUSTOMER_KEY)),
                       schemas.CUSTOMER_COLUMNS)
    decided_b = settle(BRANCHES, stage_branches(raw_b, store.read(BRANCHES).select(schemas.BRANCH_KEY)),
                       schemas.BRANCH_COLUMNS)
    decided_t = settle(TRANSACTIONS,
                       stage_transactions(raw_t, store.read(CUSTOMERS), store.read(BRANCHES),
                                          store.read(TRANSACTIONS).select(schemas.TRANSACTION_KEY)),
                       schemas.TRANSACTION_COLUMNS)
    return load_counts(StagedLoad(decided_c, decided_b, decided_t))


def read_warehouse(spark: SparkSession, warehouse: str) -> Warehouse:
    store = TableStore(spark, warehouse)
    return Warehouse(store.read(CUSTOMERS), store.read(BRANCHES), store.read(TRANSACTIONS))


# ---------------------------------------------------------------------------
# Feed checks before loading


def _good(df: DataFrame) -> DataFrame:
    return df.filter(F.col(schemas.CORRUPT).isNull())


def check_primary_keys(feeds: Feeds) -> DataFrame:
    """Null and repeated keys of the three card feeds (corrupt records left out)."""
    good = {name: feeds.table(name).filter(F.col(schemas.CORRUPT).isNull())
            for name in ("cardholders", "branch_offices", "card_transactions")}
    return (integrity.null_and_repeated_keys(good["cardholders"], "cardholders", "SSN")
            .unionByName(integrity.null_and_repeated_keys(good["branch_offices"], "branch_offices", "BRANCH_CODE"))
            .unionByName(integrity.null_and_repeated_keys(good["card_transactions"], "card_transactions",
                                                          "TRANSACTION_ID")))


def check_foreign_keys(feeds: Feeds) -> DataFrame:
    """Transactions naming a customer or branch absent from the feeds: TRANSACTION_ID, FK_COLUMN, FK_VALUE."""
    tx = _good(feeds.card_transactions)
    return (integrity.unknown_references(tx, "CUST_SSN", _good(feeds.cardholders), "SSN", "TRANSACTION_ID")
            .unionByName(integrity.unknown_references(tx, "BRANCH_CODE", _good(feeds.branch_offices),
                                                      "BRANCH_CODE", "TRANSACTION_ID")))


def check_column_widths(feeds: Feeds) -> DataFrame:
    """Cleaned values longer than their declared widths, one row per row and column."""
    return (integrity.width_violations(cleaning.clean_customers(_good(feeds.cardholders)), CUSTOMERS, "SSN",
                                       schemas.CUSTOMER_WIDTHS)
            .unionByName(integrity.width_violations(cleaning.clean_branches(_good(feeds.branch_offices)), BRANCHES,
                                                    "BRANCH_CODE", schemas.BRANCH_WIDTHS))
            .unionByName(integrity.width_violations(cleaning.clean_transactions(_good(feeds.card_transactions)),
                                                    TRANSACTIONS, "TRANSACTION_ID", schemas.TRANSACTION_WIDTHS)))


def split_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records without ``_corrupt_record``, corrupt records' raw text)."""
    good = df.filter(F.col(schemas.CORRUPT).isNull()).drop(schemas.CORRUPT)
    bad = df.filter(F.col(schemas.CORRUPT).isNotNull()).select(F.col(schemas.CORRUPT).alias("RAW_TEXT"))
    return good, bad


def quarantine_corrupt_records(feeds: Feeds, quarantine_dir: str) -> DataFrame:
    """Write every feed's corrupt records to ``quarantine_dir/<feed>`` and return them (TABLE_NAME, RAW_TEXT)."""
    spark = feeds.spark
    out = None
    for name in ("cardholders", "branch_offices", "card_transactions"):
        _, bad = split_corrupt(feeds.table(name))
        bad.write.mode("errorifexists").parquet(f"{quarantine_dir}/{name}")
        part = spark.read.parquet(f"{quarantine_dir}/{name}").select(F.lit(name).alias("TABLE_NAME"), "RAW_TEXT")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Jobs over a feed folder


def etl_customers_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw customer records in the stored customer layout, one row per feed row."""
    return cleaning.clean_customers(Feeds(spark, feed_dir).cardholders)


def etl_branches_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw branch records in the stored branch layout, one row per feed row."""
    return cleaning.clean_branches(Feeds(spark, feed_dir).branch_offices)


def etl_transactions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw transactions in the stored layout, one row per feed row."""
    return cleaning.clean_transactions(Feeds(spark, feed_dir).card_transactions)


def feed_paths(feed_dir: str) -> tuple[str, str, str]:
    base = feed_dir.rstrip("/")
    return (f"{base}/cardholders.parquet", f"{base}/branch_offices.parquet", f"{base}/card_transactions.parquet")


def load_card_warehouse_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the card feeds of ``feed_dir`` into a new warehouse; loaded and rejected counts."""
    return load_card_warehouse(spark, *feed_paths(feed_dir), scratch_path(spark, "warehouse"))


def rerun_card_load_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the card feeds twice into one warehouse; the counts of the second run."""
    warehouse = scratch_path(spark, "warehouse")
    load_card_warehouse(spark, *feed_paths(feed_dir), warehouse)
    return load_card_warehouse(spark, *feed_paths(feed_dir), warehouse)


def check_primary_keys_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return check_primary_keys(Feeds(spark, feed_dir))


def check_foreign_keys_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return check_foreign_keys(Feeds(spark, feed_dir))


def check_column_widths_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return check_column_widths(Feeds(spark, feed_dir))


def quarantine_corrupt_records_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quarantine_corrupt_records(Feeds(spark, feed_dir), scratch_path(spark, "quarantine"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the tables one load into an empty
# warehouse accepts, as common table expressions over the raw feed tables
# ``cardholders``, ``branch_offices`` and ``card_transactions``. Query tests
# append their own SELECT to this prefix.

SPACE_TITLE_SQL = "array_to_string(list_transform(string_split(lower({c}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"

ACCEPTED_WAREHOUSE_SQL = f"""
WITH c_clean AS (
  SELECT CAST(SSN AS VARCHAR) AS SSN,
         {SPACE_TITLE_SQL.format(c='FIRST_NAME')} AS FIRST_NAME,
         lower(MIDDLE_NAME) AS MIDDLE_NAME,
         {SPACE_TITLE_SQL.format(c='LAST_NAME')} AS LAST_NAME,
         CREDIT_CARD_NO, STREET_NAME || ', ' || APT_NO AS FULL_STREET_ADDRESS,
         CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP,
         substr(CUST_PHONE, 1, 3) || '-' || substr(CUST_PHONE, 4, 4) AS CUST_PHONE,
         CUST_EMAIL, LAST_UPDATED, _corrupt_record
  FROM cardholders),
c_rep AS (SELECT SSN FROM c_clean WHERE SSN IS NOT NULL GROUP BY SSN HAVING count(*) > 1),
customers AS (
  SELECT * EXCLUDE (_corrupt_record) FROM c_clean
  WHERE _corrupt_record IS NULL AND SSN IS NOT NULL AND SSN NOT IN (SELECT SSN FROM c_rep)
    AND NOT coalesce(length(SSN) > 11, false) AND NOT coalesce(length(FIRST_NAME) > 50, false)
    AND NOT coalesce(length(MIDDLE_NAME) > 50, false) AND NOT coalesce(length(LAST_NAME) > 50, false)
    AND NOT coalesce(length(CREDIT_CARD_NO) > 20, false) AND NOT coalesce(length(FULL_STREET_ADDRESS) > 120, false)
    AND NOT coalesce(length(CUST_CITY) > 50, false) AND NOT coalesce(length(CUST_STATE) > 50, false)
    AND NOT coalesce(length(CUST_COUNTRY) > 50, false) AND NOT coalesce(length(CUST_ZIP) > 10, false)
    AND NOT coalesce(length(CUST_PHONE) > 15, false) AND NOT coalesce(length(CUST_EMAIL) > 100, false)),
b_clean AS (
  SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
         coalesce(BRANCH_ZIP, '99999') AS BRANCH_ZIP,
         '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4)
           AS BRANCH_PHONE,
         LAST_UPDATED, _corrupt_record
  FROM branch_offices),
b_rep AS (SELECT BRANCH_CODE FROM b_clean WHERE BRANCH_CODE IS NOT NULL GROUP BY BRANCH_CODE HAVING count(*) > 1),
branches AS (
  SELECT * EXCLUDE (_corrupt_record) FROM b_clean
  WHERE _corrupt_record IS NULL AND BRANCH_CODE IS NOT NULL AND BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM b_rep)
    AND NOT coalesce(length(BRANCH_NAME) > 100, false) AND NOT coalesce(length(BRANCH_STREET) > 100, false)
    AND NOT coalesce(length(BRANCH_CITY) > 50, false) AND NOT coalesce(length(BRANCH_STATE) > 50, false)
    AND NOT coalesce(length(BRANCH_ZIP) > 10, false) AND NOT coalesce(length(BRANCH_PHONE) > 15, false)),
t_clean AS (
  SELECT TRANSACTION_ID, YEAR || lpad(MONTH, 2, '0') || lpad(DAY, 2, '0') AS TIME_ID,
         CREDIT_CARD_NO AS CUST_CC_NO, CAST(CUST_SSN AS VARCHAR) AS CUST_SSN, BRANCH_CODE,
         TRANSACTION_TYPE, TRANSACTION_VALUE, _corrupt_record
  FROM card_transactions),
t_rep AS (SELECT TRANSACTION_ID FROM t_clean WHERE TRANSACTION_ID IS NOT NULL GROUP BY TRANSACTION_ID
          HAVING count(*) > 1),
transactions AS (
  SELECT * EXCLUDE (_corrupt_record) FROM t_clean
  WHERE _corrupt_record IS NULL AND TRANSACTION_ID IS NOT NULL
    AND TRANSACTION_ID NOT IN (SELECT TRANSACTION_ID FROM t_rep)
    AND NOT coalesce(length(TIME_ID) > 8, false) AND NOT coalesce(length(CUST_CC_NO) > 20, false)
    AND NOT coalesce(length(CUST_SSN) > 11, false) AND NOT coalesce(length(TRANSACTION_TYPE) > 50, false)
    AND (CUST_SSN IS NULL OR CUST_SSN IN (SELECT SSN FROM customers))
    AND (BRANCH_CODE IS NULL OR BRANCH_CODE IN (SELECT BRANCH_CODE FROM branches)))
"""

# Money as the warehouse sums it: each value rounded half-up to cents from its
# shortest decimal text, summed exactly.
CENTS_SQL = "round(CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 20)), 2)"
MONEY_SUM_SQL = "CAST(sum(" + CENTS_SQL + ") AS DOUBLE)"

# The case- and accent-blind group key of a text value.
FOLD_SQL = "lower(strip_accents({c}))"

ETL_CUSTOMERS_SQL = f"""
SELECT CAST(SSN AS VARCHAR) AS SSN, {SPACE_TITLE_SQL.format(c='FIRST_NAME')} AS FIRST_NAME,
       lower(MIDDLE_NAME) AS MIDDLE_NAME, {SPACE_TITLE_SQL.format(c='LAST_NAME')} AS LAST_NAME, CREDIT_CARD_NO,
       STREET_NAME || ', ' || APT_NO AS FULL_STREET_ADDRESS, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP,
       substr(CUST_PHONE, 1, 3) || '-' || substr(CUST_PHONE, 4, 4) AS CUST_PHONE, CUST_EMAIL, LAST_UPDATED
FROM cardholders
"""

ETL_BRANCHES_SQL = """
SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE, coalesce(BRANCH_ZIP, '99999') AS BRANCH_ZIP,
       '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7, 4)
         AS BRANCH_PHONE, LAST_UPDATED
FROM branch_offices
"""

ETL_TRANSACTIONS_SQL = """
SELECT TRANSACTION_ID, YEAR || lpad(MONTH, 2, '0') || lpad(DAY, 2, '0') AS TIME_ID, CREDIT_CARD_NO AS CUST_CC_NO,
       CAST(CUST_SSN AS VARCHAR) AS CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE
FROM card_transactions
"""

_REASONS_SQL = ACCEPTED_WAREHOUSE_SQL + """
, c_r AS (
  SELECT CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt' WHEN SSN IS NULL THEN 'null_key'
              WHEN SSN IN (SELECT SSN FROM c_rep) THEN 'repeated_key'
              WHEN coalesce(length(SSN) > 11, false) OR coalesce(length(FIRST_NAME) > 50, false)
                OR coalesce(length(MIDDLE_NAME) > 50, false) OR coalesce(length(LAST_NAME) > 50, false)
                OR coalesce(length(CREDIT_CARD_NO) > 20, false) OR coalesce(length(FULL_STREET_ADDRESS) > 120, false)
                OR coalesce(length(CUST_CITY) > 50, false) OR coalesce(length(CUST_STATE) > 50, false)
                OR coalesce(length(CUST_COUNTRY) > 50, false) OR coalesce(length(CUST_ZIP) > 10, false)
                OR coalesce(length(CUST_PHONE) > 15, false) OR coalesce(length(CUST_EMAIL) > 100, false)
                THEN 'width' END AS r FROM c_clean),
b_r AS (
  SELECT CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt' WHEN BRANCH_CODE IS NULL THEN 'null_key'
              WHEN BRANCH_CODE IN (SELECT BRANCH_CODE FROM b_rep) THEN 'repeated_key'
              WHEN coalesce(length(BRANCH_NAME) > 100, false) OR coalesce(length(BRANCH_STREET) > 100, false)
                OR coalesce(length(BRANCH_CITY) > 50, false) OR coalesce(length(BRANCH_STATE) > 50, false)
                OR coalesce(length(BRANCH_ZIP) > 10, false) OR coalesce(length(BRANCH_PHONE) > 15, false)
                THEN 'width' END AS r FROM b_clean),
t_r AS (
  SELECT CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt' WHEN TRANSACTION_ID IS NULL THEN 'null_key'
              WHEN TRANSACTION_ID IN (SELECT TRANSACTION_ID FROM t_rep) THEN 'repeated_key'
              WHEN coalesce(length(TIME_ID) > 8, false) OR coalesce(length(CUST_CC_NO) > 20, false)
                OR coalesce(length(CUST_SSN) > 11, false) OR coalesce(length(TRANSACTION_TYPE) > 50, false)
                THEN 'width'
              WHEN CUST_SSN IS NOT NULL AND CUST_SSN NOT IN (SELECT SSN FROM customers) THEN 'unknown_customer'
              WHEN BRANCH_CODE IS NOT NULL AND BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branches)
                THEN 'unknown_branch' END AS r FROM t_clean),
all_r AS (SELECT 'customers' AS TABLE_NAME, r FROM c_r UNION ALL SELECT 'branches', r FROM b_r
          UNION ALL SELECT 'transactions', r FROM t_r)
"""

LOAD_CARD_WAREHOUSE_SQL = _REASONS_SQL + """
SELECT TABLE_NAME, CASE WHEN r IS NULL THEN 'loaded' ELSE 'rejected' END AS OUTCOME, r AS REASON,
       count(*) AS ROW_COUNT
FROM all_r GROUP BY 1, 2, 3
"""

RERUN_CARD_LOAD_SQL = _REASONS_SQL + """
SELECT TABLE_NAME, 'rejected' AS OUTCOME, coalesce(r, 'stored_key') AS REASON, count(*) AS ROW_COUNT
FROM all_r GROUP BY 1, 2, 3
"""

CHECK_PRIMARY_KEYS_SQL = """
WITH k AS (SELECT 'cardholders' AS t, CAST(SSN AS VARCHAR) AS k FROM cardholders WHERE _corrupt_record IS NULL
           UNION ALL SELECT 'branch_offices', CAST(BRANCH_CODE AS VARCHAR) FROM branch_offices
                     WHERE _corrupt_record IS NULL
           UNION ALL SELECT 'card_transactions', CAST(TRANSACTION_ID AS VARCHAR) FROM card_transactions
                     WHERE _corrupt_record IS NULL)
SELECT t AS TABLE_NAME, k AS KEY_VALUE, 'repeated_key' AS REASON, count(*) AS ROW_COUNT
FROM k WHERE k IS NOT NULL GROUP BY t, k HAVING count(*) > 1
UNION ALL
SELECT t, NULL, 'null_key', count(*) FROM k WHERE k IS NULL GROUP BY t
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH t AS (SELECT * FROM card_transactions WHERE _corrupt_record IS NULL)
SELECT TRANSACTION_ID, 'CUST_SSN' AS FK_COLUMN, CUST_SSN AS FK_VALUE FROM t
WHERE CUST_SSN IS NOT NULL
  AND CUST_SSN NOT IN (SELECT SSN FROM cardholders WHERE _corrupt_record IS NULL AND SSN IS NOT NULL)
UNION ALL
SELECT TRANSACTION_ID, 'BRANCH_CODE', BRANCH_CODE FROM t
WHERE BRANCH_CODE IS NOT NULL
  AND BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_offices
                          WHERE _corrupt_record IS NULL AND BRANCH_CODE IS NOT NULL)
"""

_WIDTH_ROWS = "SELECT '{t}' AS TABLE_NAME, CAST({k} AS VARCHAR) AS KEY_VALUE, '{c}' AS COLUMN_NAME, " \
              "CAST(length({c}) AS INTEGER) AS LENGTH, {w} AS WIDTH FROM {src} WHERE length({c}) > {w}"

CHECK_COLUMN_WIDTHS_SQL = ACCEPTED_WAREHOUSE_SQL + " " + "\nUNION ALL\n".join(
    [_WIDTH_ROWS.format(t="customers", k="SSN", c=c, w=w, src="(SELECT * FROM c_clean WHERE _corrupt_record IS NULL)")
     for c, w in schemas.CUSTOMER_WIDTHS.items()]
    + [_WIDTH_ROWS.format(t="branches", k="BRANCH_CODE", c=c, w=w,
                          src="(SELECT * FROM b_clean WHERE _corrupt_record IS NULL)")
       for c, w in schemas.BRANCH_WIDTHS.items()]
    + [_WIDTH_ROWS.format(t="transactions", k="TRANSACTION_ID", c=c, w=w,
                          src="(SELECT * FROM t_clean WHERE _corrupt_record IS NULL)")
       for c, w in schemas.TRANSACTION_WIDTHS.items()])

QUARANTINE_CORRUPT_RECORDS_SQL = """
SELECT 'cardholders' AS TABLE_NAME, _corrupt_record AS RAW_TEXT FROM cardholders WHERE _corrupt_record IS NOT NULL
UNION ALL SELECT 'branch_offices', _corrupt_record FROM branch_offices WHERE _corrupt_record IS NOT NULL
UNION ALL SELECT 'card_transactions', _corrupt_record FROM card_transactions WHERE _corrupt_record IS NOT NULL
"""
