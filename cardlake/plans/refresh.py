"""Stored card reports that follow the warehouse: changed rows alone bring them up to date.

Beside the reports their totals are stored: counts and cents for each type, month, customer, branch and state.
A changed row takes its old version out of the totals and adds its new one, which whole numbers
do exactly. So after a delivery, customer updates or closures no unchanged transaction is added up again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.functions import money, text
from cardlake.operators import cleaning, integrity
from cardlake.operators import relational as rel
from cardlake.plans.customers import apply_updates, batch_time_of, customer_updates
from cardlake.plans.loading import BRANCHES, CARD_ORDER, CUSTOMERS, TRANSACTIONS
from cardlake.plans.merging import ARRIVAL, merge_card_feeds, newest_rows
from cardlake.plans.reports import branch_identifier
from cardlake.session import saved, scratch_path
from cardlake.sources.feeds import Feeds
from cardlake.sources.tables import TableStore

TOTALS, REPORTS = "report_totals", "card_reports"
# Values too large for cents are part of the group, so that taking one out leaves no rounding error.
_GROUP = ["kind", "key", "month", "large"]
TOTALS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("large", T.DoubleType()), T.StructField("rows", T.LongType()), T.StructField("valued", T.LongType()),
    T.StructField("cents", T.DecimalType(38, 0)),
])
REPORTS_SCHEMA = T.StructType([
    T.StructField("REPORT", T.StringType()), T.StructField("POSITION", T.IntegerType()),
    T.StructField("LABEL", T.StringType()), T.StructField("VALUE", T.DoubleType()),
])
CUTOFF = _dt.datetime(2018, 12, 1, tzinfo=_dt.timezone.utc)


def _totals(rows: DataFrame, *groups: Column) -> DataFrame:
    """What rows add to the totals of their groups; rows with a negative ``_sign`` are taken out."""
    value = F.col("TRANSACTION_VALUE") if "TRANSACTION_VALUE" in rows.columns else F.lit(None).cast("double")
    finite, ordinary = F.abs("_value") < float("inf"), F.abs("_value") < 1e25
    cells = rows.select("_sign", value.alias("_value"), F.inline(F.array_compact(F.array(*groups))))
    return (cells.withColumn("large", F.when(finite & ~ordinary, F.col("_value"))).groupBy(*_GROUP).agg(
        F.sum("_sign").alias("rows"), F.sum(F.when(finite, F.col("_sign")).otherwise(0)).alias("valued"),
        F.coalesce(money.cent_sum(F.when(ordinary, F.col("_value") * F.col("_sign"))), F.lit(0).cast("decimal(38,0)")).alias("cents")))


def _group(kind: str, key: Column, month: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.cast("string").alias("key"),
                    (F.lit(None) if month is None else month).cast("string").alias("month"))


def transaction_totals(rows: DataFrame) -> DataFrame:
    """Totals of each type's spelling, month, customer, and branch (Healthcare only) from signed transactions."""
    care = text.blind_equals("TRANSACTION_TYPE", "Healthcare") & F.col("BRANCH_CODE").isNotNull()
    return _totals(rows, _group("type", F.col("TRANSACTION_TYPE")),
                   _group("month", F.substring("TIME_ID", 1, 4), F.substring("TIME_ID", 5, 2)),
                   F.when(F.col("CUST_SSN").isNotNull(), _group("customer", F.col("CUST_SSN"))),
                   F.when(care, _group("branch", F.col("BRANCH_CODE"))))


def customer_totals(rows: DataFrame) -> DataFrame:
    """Totals of each state's spelling from signed customers."""
    return _totals(rows, _group("state", F.col("CUST_STATE")))


def _ranked(report: str, rows: DataFrame, label: Column | str, value: str, order: Sequence[Column]) -> DataFrame:
    return rows.select(F.lit(report).alias("REPORT"), F.row_number().over(Window.orderBy(*order)).alias("POSITION"),
                       (F.col(label) if isinstance(label, str) else label).alias("LABEL"), F.col(value).cast("double").alias("VALUE"))


def reports_of(totals: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """The five card reports, in the columns of REPORTS_SCHEMA, from their totals; names come from the tables."""
    def counts(kind: str, name: str) -> DataFrame:
        return rel.folded_groups(totals.filter(F.col("kind") == kind).withColumnRenamed("key", name), name, [F.sum("rows").alias("rows")])

    def amounts(kind: str) -> DataFrame:
        large = F.sum(F.col("large") * F.col("rows"))
        total = F.coalesce(money.amount(F.sum("cents")) + large, money.amount(F.sum("cents")))
        return totals.filter(F.col("kind") == kind).groupBy("key").agg(F.when(F.sum("valued") > 0, total).alias("total"))

    types = counts("type", "label").withColumn("share", rel.share_percent("rows"))
    by_count = [F.desc("rows"), F.asc_nulls_last("label")]
    states = rel.top_k(counts("state", "label"), 10, *by_count)
    by_month = [F.desc("rows"), F.asc_nulls_last("key"), F.asc_nulls_last("month")]
    months = rel.top_k(totals.filter(F.col("kind") == "month").groupBy("key", "month").agg(F.sum("rows").alias("rows")), 3, *by_month)
    by_total = [F.desc_nulls_last("total"), F.asc("SSN")]
    spenders = rel.top_k(amounts("customer").withColumnRenamed("key", "SSN"), 10, *by_total)
    by_care = [F.desc_nulls_last("total"), F.asc("BRANCH_CODE")]
    caring = rel.top_k(amounts("branch").select(F.col("key").cast("long").alias("BRANCH_CODE"), "total"), 10, *by_care)
    parts = [
        _ranked("transaction_type_share", types, "label", "share", by_count),
        _ranked("top_states", states, "label", "rows", by_count),
        _ranked("top_customers", F.broadcast(spenders).join(customers, "SSN"), text.full_name("FIRST_NAME", "LAST_NAME"), "total", by_total),
        _ranked("top_months", months, F.concat("month", F.lit("-"), "key"), "rows", by_month),
        _ranked("top_healthcare_branches", F.broadcast(caring).join(branches, "BRANCH_CODE"), branch_identifier(), "total", by_care)]
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def _store_reports(store: TableStore, totals: DataFrame) -> None:
    """Store the totals, leaving out groups without rows, and the reports that follow from them."""
    store.write_version(TOTALS, totals.groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in ("rows", "valued", "cents")]).filter("rows <> 0"))
    store.write_version(REPORTS, reports_of(store.read(TOTALS), store.read(CUSTOMERS), store.read(BRANCHES)))


def start_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute and store the reports of a warehouse of merged card feeds from all its rows."""
    store = TableStore(spark, warehouse)
    store.create(TOTALS, TOTALS_SCHEMA)
    store.create(REPORTS, REPORTS_SCHEMA)
    added = F.lit(1).alias("_sign")
    _store_reports(store, transaction_totals(store.read(TRANSACTIONS).select("*", added))
                   .unionByName(customer_totals(store.read(CUSTOMERS).select("*", added))))
    return store.read(REPORTS)


def _replace(store: TableStore, table: str, keys: DataFrame, parts: Sequence[int], fresh: DataFrame | None = None) -> None:
    """Take the rows with one of ``keys`` out of ``parts``, which hold them, and add ``fresh``."""
    if parts:
        kept = rel.join_small(store.read_parts(table, parts), keys, store.declaration(table)[1], "left_anti")
        store.write_parts(table, kept if fresh is None else kept.unionByName(fresh), parts, order=CARD_ORDER if table == TRANSACTIONS else ())


def _change(store: TableStore, table: str, new: DataFrame) -> DataFrame:
    """Store ``new``, one (key, row) for each key to change, null to remove it; only parts with such keys are read and written.

    Returns the old and new rows with their ``_sign``.
    """
    key = store.declaration(table)[1]
    new = saved(new, f"change-{table}")
    parts = store.parts_of(table, new)
    old = saved(rel.join_small(store.read_parts(table, parts), new.select(key), key, "left_semi"), f"change-{table}")
    fresh = new.filter(F.col("row").isNotNull()).select("row.*")
    _replace(store, table, new.select(key), parts, fresh)
    return old.withColumn("_sign", F.lit(-1)).unionByName(fresh.withColumn("_sign", F.lit(1)))


def _remove(store: TableStore, table: str, gone: DataFrame) -> DataFrame:
    """Remove ``gone``, saved rows of ``table``; returns them with their ``_sign``."""
    _replace(store, table, gone.select(store.declaration(table)[1]), store.parts_of(table, gone))
    return gone.withColumn("_sign", F.lit(-1))


def _orphans(transactions: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """The transactions of any of these customers or branches, found in one scan."""
    marked = transactions
    for parents, key, column in ((customers, "SSN", "CUST_SSN"), (branches, "BRANCH_CODE", "BRANCH_CODE")):
        marked = rel.join_small(marked, parents.select(F.col(key).alias(column), F.lit(True).alias(f"_{column}")), column, "left")
    return marked.filter("_CUST_SSN or _BRANCH_CODE").select(transactions.columns)


def _arrived(store: TableStore, transactions: DataFrame) -> DataFrame:
    """(key, row) for each transaction id of a delivery: its newest row, or null if that conflicts or names an unknown parent."""
    key = schemas.TRANSACTION_KEY
    cleaned = cleaning.clean_transactions(transactions, [ARRIVAL, schemas.CORRUPT])
    usable = cleaned.filter(F.col(schemas.CORRUPT).isNull() & F.col(key).isNotNull() & ~integrity.too_wide(schemas.TRANSACTION_WIDTHS))
    newest = newest_rows(usable.drop(schemas.CORRUPT), key, ARRIVAL)
    known = F.col("_ties") == 1
    for column, parent in (("CUST_SSN", CUSTOMERS), ("BRANCH_CODE", BRANCHES)):
        newest = integrity.flag_keys(newest, column, store.read(parent), store.declaration(parent)[1], f"_{parent}")
        known &= F.col(column).isNull() | F.col(f"_{parent}")
    return newest.select(key, F.when(known, F.struct(*store.read(TRANSACTIONS).columns)).alias("row")).distinct()


def refresh_reports(spark: SparkSession, warehouse: str, transactions: DataFrame, requests: DataFrame, closures: DataFrame,
                    batch_time: _dt.datetime) -> DataFrame:
    """Bring warehouse and stored reports up to date; returns both states of each report's rows side by side.

    First come ``transactions``, raw feed rows that arrived after all stored ones: the newest row of each id
    replaces what is stored, and nothing stays under an id whose newest rows differ or name an unknown customer
    or branch. Then accepted change requests update customers, then closed customers and branches go with their transactions.
    """
    store = TableStore(spark, warehouse)
    before = store.read(REPORTS)
    totals = [store.read(TOTALS), transaction_totals(_change(store, TRANSACTIONS, _arrived(store, transactions)))]

    customers = store.read(CUSTOMERS)
    matched = saved(rel.join_small(customers, customer_updates(customers, requests).select("SSN"), "SSN", "left_semi"), "matched-customers")
    updated = apply_updates(matched, requests, batch_time)
    totals.append(customer_totals(_change(store, CUSTOMERS, updated.select("SSN", F.struct(*customers.columns).alias("row")))))

    def closed(table: str, key: str) -> DataFrame:
        named = closures.select(F.col(key).cast(store.read(table).schema[key].dataType).alias(key)).dropna().distinct()
        return saved(rel.join_small(store.read(table), named, key, "left_semi"), f"closed-{table}")

    gone_customers, gone_branches = closed(CUSTOMERS, "SSN"), closed(BRANCHES, "BRANCH_CODE")
    orphans = saved(_orphans(store.read(TRANSACTIONS), gone_customers, gone_branches), "closed-transactions")
    totals.append(transaction_totals(_remove(store, TRANSACTIONS, orphans)))
    totals.append(customer_totals(_remove(store, CUSTOMERS, gone_customers)))
    _remove(store, BRANCHES, gone_branches)

    first, *rest = totals
    for part in rest:
        first = first.unionByName(part)
    _store_reports(store, first)
    states = [df.withColumnsRenamed({"LABEL": f"LABEL_{name}", "VALUE": f"VALUE_{name}"})
              for name, df in (("BEFORE", before), ("AFTER", store.read(REPORTS)))]
    return states[0].join(states[1], ["REPORT", "POSITION"], "full_outer")


def report_refresh_job(spark: SparkSession, feed_dir: str, cutoff: _dt.datetime = CUTOFF) -> DataFrame:
    """Reports of what had arrived before ``cutoff``, and after the rest, the change requests and the closures."""
    feeds, root = Feeds(spark, feed_dir), scratch_path(spark, "warehouse")
    early = F.col(ARRIVAL) < F.lit(cutoff)
    merge_card_feeds(spark, root, feeds.cardholders, feeds.branch_offices, feeds.card_transactions.filter(early))
    start_reports(spark, root)
    return refresh_reports(spark, root, feeds.card_transactions.filter(~early), feeds.change_requests, feeds.account_closures,
                           batch_time_of(feeds.change_requests))
