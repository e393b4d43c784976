"""Streaming jobs over arriving feed files.

* ``ingest_transactions``: quarantine bad rows, keep the first arrival of each
  transaction id, and append the cleaned rows to the warehouse; no row is
  dropped for lateness.
* ``stream_monthly_bills`` / ``stream_type_counts`` / ``stream_branch_hourly_volume``:
  the same choice of rows, of which each micro-batch appends what it adds to every
  group; readers sum these (late rows count in their own month; none is closed early).
* ``stream_card_bursts``: the same choice of rows, joined to runs of quick use of one card.
* ``stream_late_arrivals``: arrival delays, of which each micro-batch appends its counts per month.
* ``stream_customer_upserts``: apply change requests batch by batch.
* ``stream_loan_feed_refresh``: keep the latest response per URL and reload the
  loan table after each batch.

Every job resumes from its checkpoint after a stop, and replaying a batch
rewrites only that batch's folders.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.functions import dates, money
from cardlake.operators import cleaning, integrity
from cardlake.operators import relational as rel
from cardlake.plans.customers import apply_updates
from cardlake.plans.loans import LoanFeedFailure, accepted_loans, latest_responses
from cardlake.plans.lookups import with_billing_month
from cardlake.streaming.common import REASON, BatchTable, first_arrivals, run_until_caught_up


def classify_arrivals(stream: DataFrame, customers: DataFrame | None, branches: DataFrame | None) -> DataFrame:
    """Add ``_reason`` to arriving raw transactions: corrupt, null_key, width, unknown_customer,
    unknown_branch (the reference checks are skipped when ``customers``/``branches`` is None)."""
    cleaned = cleaning.clean_transactions(stream, extra=[c for c in stream.columns
                                                          if c in (schemas.CORRUPT, "RECEIVED_AT", "_seq")])
    checks = [("corrupt", F.col(schemas.CORRUPT).isNotNull()), ("null_key", F.col("TRANSACTION_ID").isNull())]
    if customers is not None:
        checks.append(("width", integrity.too_wide(schemas.TRANSACTION_WIDTHS)))
        keys = customers.select(F.col("SSN").alias("_c")).distinct().withColumn("_customer_ok", F.lit(True))
        cleaned = rel.join_small(cleaned, keys, F.col("CUST_SSN") == F.col("_c"), "left").drop("_c")
        checks.append(("unknown_customer", F.col("CUST_SSN").isNotNull() & F.col("_customer_ok").isNull()))
    if branches is not None:
        keys = branches.select(F.col("BRANCH_CODE").alias("_b")).distinct().withColumn("_branch_ok", F.lit(True))
        cleaned = rel.join_small(cleaned, keys, F.col("BRANCH_CODE") == F.col("_b"), "left").drop("_b")
        checks.append(("unknown_branch", F.col("BRANCH_CODE").isNotNull() & F.col("_branch_ok").isNull()))
    reason = None
    for name, test in checks:
        reason = F.when(test, name) if reason is None else reason.when(test, name)
    return cleaned.withColumn(REASON, reason).drop("_customer_ok", "_branch_ok")


def _run_over_kept(spark: SparkSession, arrivals: DataFrame, out_root: str, checkpoint: str, order: Sequence[str],
                   schema: T.StructType, then: Callable[[DataFrame, int], None] | None = None) -> BatchTable:
    """Store the first arrival of each clean transaction id, in the columns of ``schema``, and quarantine
    the rows with a reason; ``then`` gets what each micro-batch has added. Returns the stored table.

    The ids seen so far are those of the table, so a later copy is dropped however late it
    comes, and a repeated batch is compared with the batches before it only.
    """
    table, quarantine = BatchTable(spark, f"{out_root}/transactions"), BatchTable(spark, f"{out_root}/_quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = batch.filter(F.col(REASON).isNull())
        new = first_arrivals(clean, table.read_batches(schema, before=batch_id), "TRANSACTION_ID", order)
        table.write_batch(new.select(schema.fieldNames()), batch_id)
        quarantine.write_batch(batch.filter(F.col(REASON).isNotNull())
                               .select(*schemas.TRANSACTION_COLUMNS, "RECEIVED_AT", schemas.CORRUPT, REASON), batch_id)
        if then:
            then(table.read_batch(batch_id), batch_id)

    run_until_caught_up(arrivals.writeStream.foreachBatch(sink), checkpoint)
    return table


def ingest_transactions(spark: SparkSession, stream: DataFrame, customers: DataFrame, branches: DataFrame,
                        out_root: str, checkpoint: str, order: Sequence[str] = ("RECEIVED_AT",)) -> DataFrame:
    """Run the ingest until caught up; returns the ingested transactions (stored layout)."""
    table = _run_over_kept(spark, classify_arrivals(stream, customers, branches), out_root, checkpoint, order,
                           schemas.STORED_TRANSACTION)
    return table.read_batches(schemas.STORED_TRANSACTION)


BILL_SCHEMA = T.StructType([
    T.StructField("CUST_CC_NO", T.StringType()), T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()), T.StructField("TRANSACTION_COUNT", T.LongType()),
    T.StructField("_cents", T.DecimalType(38, 0)),
])


def stream_monthly_bills(spark: SparkSession, stream: DataFrame, customers: DataFrame, branches: DataFrame,
                         out_root: str, checkpoint: str, order: Sequence[str] = ("RECEIVED_AT",)) -> DataFrame:
    """Keep every card's monthly bill current as transactions arrive; returns the current bills.

    Every micro-batch appends the counts and cents it adds to each card-month
    (late rows add to their own month; no month is closed). Readers sum them.
    """
    bills = BatchTable(spark, f"{out_root}/monthly_bills")

    def add(kept: DataFrame, batch_id: int) -> None:
        billed = with_billing_month(kept.filter(F.col("CUST_CC_NO").isNotNull())).filter(F.col("YEAR").isNotNull())
        bills.write_batch(billed.groupBy("CUST_CC_NO", "YEAR", "MONTH").agg(
            F.count(F.lit(1)).alias("TRANSACTION_COUNT"), money.cent_sum("TRANSACTION_VALUE").alias("_cents")), batch_id)

    _run_over_kept(spark, classify_arrivals(stream, customers, branches), out_root, checkpoint, order,
                   schemas.STORED_TRANSACTION, add)
    return bills.read_totals(["CUST_CC_NO", "YEAR", "MONTH"], BILL_SCHEMA).select(
        "CUST_CC_NO", "YEAR", "MONTH", "TRANSACTION_COUNT", money.amount("_cents").alias("MONTHLY_BILL"))


TYPE_SCHEMA = T.StructType([
    T.StructField("TRANSACTION_TYPE", T.StringType()), T.StructField("TRANSACTION_COUNT", T.LongType()),
])


def stream_type_counts(spark: SparkSession, stream: DataFrame, customers: DataFrame, branches: DataFrame,
                       out_root: str, checkpoint: str, order: Sequence[str] = ("RECEIVED_AT",)) -> DataFrame:
    """Running count and share of each type group over the kept transactions.

    Each exact spelling is counted (few rows); spellings are grouped ignoring
    case and accents, and shares taken, when the counts are read.
    """
    counts = BatchTable(spark, f"{out_root}/type_counts")

    def add(kept: DataFrame, batch_id: int) -> None:
        counts.write_batch(kept.groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("TRANSACTION_COUNT")), batch_id)

    _run_over_kept(spark, classify_arrivals(stream, customers, branches), out_root, checkpoint, order,
                   schemas.STORED_TRANSACTION, add)
    current = counts.read_totals(["TRANSACTION_TYPE"], TYPE_SCHEMA)
    groups = rel.folded_groups(current, "TRANSACTION_TYPE",
                               [F.sum("TRANSACTION_COUNT").cast("long").alias("TRANSACTION_COUNT")])
    return groups.select("TRANSACTION_TYPE", "TRANSACTION_COUNT",
                         rel.share_percent("TRANSACTION_COUNT").alias("PERCENTAGE"))


HOURLY_SCHEMA = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()), T.StructField("WINDOW_START", T.TimestampType()),
    T.StructField("TRANSACTION_COUNT", T.LongType()), T.StructField("_cents", T.DecimalType(38, 0)),
])


_ARRIVED = T.StructType([*schemas.STORED_TRANSACTION, T.StructField("RECEIVED_AT", T.TimestampType())])


def stream_branch_hourly_volume(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                                order: Sequence[str] = ("RECEIVED_AT",)) -> DataFrame:
    """Transactions and value per branch and hour of arrival (first arrival per id only).

    A file may bring an hour's rows at any time later, so every hour stays open and no row is
    dropped. Each micro-batch appends what it adds to its hours; readers sum them.
    """
    hourly = BatchTable(spark, f"{out_root}/branch_hourly")

    def add(kept: DataFrame, batch_id: int) -> None:
        volume = kept.groupBy("BRANCH_CODE", F.window("RECEIVED_AT", "1 hour").alias("_w")).agg(
            F.count(F.lit(1)).alias("TRANSACTION_COUNT"), money.cent_sum("TRANSACTION_VALUE").alias("_cents"))
        hourly.write_batch(volume.select("BRANCH_CODE", F.col("_w.start").alias("WINDOW_START"), "TRANSACTION_COUNT",
                                         "_cents"), batch_id)

    _run_over_kept(spark, classify_arrivals(stream, None, None), out_root, checkpoint, order, _ARRIVED, add)
    return hourly.read_totals(["BRANCH_CODE", "WINDOW_START"], HOURLY_SCHEMA).select(
        "BRANCH_CODE", "WINDOW_START", "TRANSACTION_COUNT", money.amount("_cents").alias("TOTAL_VALUE"))


_PART_SCHEMA = T.StructType([
    T.StructField("CUST_CC_NO", T.StringType()), T.StructField("_part", T.LongType()),
    T.StructField("FIRST_AT", T.TimestampType()), T.StructField("LAST_AT", T.TimestampType()),
    T.StructField("TRANSACTION_COUNT", T.LongType()), T.StructField("_cents", T.DecimalType(38, 0)),
    T.StructField("_huge", T.DoubleType()),
])
BURST_GAP = _dt.timedelta(minutes=30)


def burst_parts(arrivals: DataFrame, gap: _dt.timedelta = BURST_GAP) -> DataFrame:
    """Each card's transactions within every stretch of ``gap`` on the clock, in the columns of _PART_SCHEMA.

    Two of them are never more than ``gap`` apart, so a part belongs to one burst whatever else arrives. However
    many transactions a card has, it sends one row a stretch through a shuffle.
    """
    at = F.unix_micros("RECEIVED_AT")
    start = at - F.pmod(at, F.lit(max(1, gap // _dt.timedelta(microseconds=1))))
    return arrivals.filter(F.col("CUST_CC_NO").isNotNull()).groupBy("CUST_CC_NO", start.alias("_part")).agg(
        F.min("RECEIVED_AT").alias("FIRST_AT"), F.max("RECEIVED_AT").alias("LAST_AT"), F.count(F.lit(1)).alias("TRANSACTION_COUNT"),
        *money.partial_sums("TRANSACTION_VALUE"))


def card_bursts(parts: DataFrame, gap: _dt.timedelta = BURST_GAP, min_count: int = 4) -> DataFrame:
    """Runs of at least ``min_count`` transactions of one card, each received at most ``gap`` after the one before.

    ``parts`` are those of ``burst_parts``; several may cover the same stretch. TOTAL_VALUE is null if no
    transaction of the burst has a value.
    """
    added = [F.min("FIRST_AT").alias("FIRST_AT"), F.max("LAST_AT").alias("LAST_AT"), F.sum("TRANSACTION_COUNT").alias("TRANSACTION_COUNT")]
    whole = parts.repartition("CUST_CC_NO").groupBy("CUST_CC_NO", "_part").agg(
        *added, F.sum("_cents").alias("_cents"), F.sum("_huge").alias("_huge"))
    card = Window.partitionBy("CUST_CC_NO").orderBy("_part")
    pause = F.unix_micros("FIRST_AT") - F.unix_micros(F.lag("LAST_AT").over(card))
    bursts = (whole.withColumn("_new", (pause > gap // _dt.timedelta(microseconds=1)).cast("int"))
              .withColumn("_burst", F.coalesce(F.sum("_new").over(card.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))))
    return bursts.groupBy("CUST_CC_NO", "_burst").agg(*added, money.summed().alias("TOTAL_VALUE")).filter(
        F.col("TRANSACTION_COUNT") >= min_count).drop("_burst")


def stream_card_bursts(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str, order: Sequence[str] = ("RECEIVED_AT",),
                       gap: _dt.timedelta = BURST_GAP, min_count: int = 4) -> DataFrame:
    """Cards used ``min_count`` times or more in quick succession, from the first arrival of each transaction id.

    Each micro-batch appends its parts of bursts; readers join them, so late rows extend or connect
    bursts and the result does not depend on the batches. Keep ``gap`` the same when resuming from a checkpoint.
    """
    parts = BatchTable(spark, f"{out_root}/burst_parts")
    _run_over_kept(spark, classify_arrivals(stream, None, None), out_root, checkpoint, order, _ARRIVED,
                   lambda kept, batch_id: parts.write_batch(burst_parts(kept, gap), batch_id))
    return card_bursts(parts.read_batches(_PART_SCHEMA), gap, min_count)


_DELAY_SCHEMA = T.StructType([
    T.StructField("YEAR", T.IntegerType()), T.StructField("MONTH", T.IntegerType()),
    T.StructField("ROW_COUNT", T.LongType()), T.StructField("LATE_COUNT", T.LongType()),
    T.StructField("MAX_DELAY_DAYS", T.IntegerType()),
])


def late_arrival_rows(stream: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per arriving row with a real date: its transaction year and month, delay in days and lateness."""
    day = dates.date_of_parts("YEAR", "MONTH", "DAY")
    dated = stream.filter(F.col(schemas.CORRUPT).isNull()).withColumn("_day", day).filter(F.col("_day").isNotNull())
    # Midnight UTC of the transaction date, in epoch microseconds (independent of the session time zone).
    midnight = F.unix_date("_day").cast("long") * F.lit(86_400_000_000)
    delay_us = F.unix_micros("RECEIVED_AT") - midnight
    return dated.select(F.year("_day").alias("YEAR"), F.month("_day").alias("MONTH"),
                        F.floor(delay_us / F.lit(86_400_000_000)).cast("int").alias("_delay"),
                        (delay_us > F.lit(lag_days * 86_400_000_000)).alias("_late"))


def stream_late_arrivals(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str,
                         lag_days: int = 7) -> DataFrame:
    """Per transaction month: rows, late rows (arrived over ``lag_days`` after the date) and the largest delay."""
    table = BatchTable(spark, f"{out_root}/late_arrivals")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.groupBy("YEAR", "MONTH").agg(
            F.count(F.lit(1)).alias("ROW_COUNT"), F.count_if("_late").alias("LATE_COUNT"),
            F.max("_delay").alias("MAX_DELAY_DAYS")), batch_id)

    run_until_caught_up(late_arrival_rows(stream, lag_days).writeStream.foreachBatch(sink), checkpoint)
    months = table.read_batches(_DELAY_SCHEMA).groupBy("YEAR", "MONTH").agg(
        F.sum("ROW_COUNT").alias("ROW_COUNT"), F.sum("LATE_COUNT").alias("LATE_COUNT"),
        F.max("MAX_DELAY_DAYS").alias("MAX_DELAY_DAYS"))
    return months.select("YEAR", "MONTH", "ROW_COUNT", "LATE_COUNT",
                         (F.col("LATE_COUNT") / F.col("ROW_COUNT") * 100).alias("LATE_PCT"), "MAX_DELAY_DAYS")


def stream_customer_upserts(spark: SparkSession, stream: DataFrame, customers: DataFrame, out_root: str,
                            checkpoint: str) -> DataFrame:
    """Apply arriving change requests batch by batch to the customer table; returns its final version.

    Each batch is applied to the version the previous batch left, with the
    batch's latest request time as its update time.
    """
    table = BatchTable(spark, f"{out_root}/customers")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        latest = table.latest_version(before=batch_id)
        current = customers if latest is None else table.read_version(latest)
        stamp = batch.agg(F.max("requested_at")).first()[0] or _dt.datetime(1970, 1, 1)
        table.write_version(apply_updates(current, batch, stamp.replace(microsecond=0, tzinfo=None)), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(sink), checkpoint)
    latest = table.latest_version()
    return customers if latest is None else table.read_version(latest)


def stream_loan_feed_refresh(spark: SparkSession, stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Reload the loan table after each batch of responses from the latest response per URL.

    When a counted response failed, that batch leaves the loan table as it was.
    """
    latest_table, loans = BatchTable(spark, f"{out_root}/latest_responses"), BatchTable(spark, f"{out_root}/loans")
    response_schema = T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ])

    def sink(batch: DataFrame, batch_id: int) -> None:
        previous = latest_table.previous(batch_id, response_schema)
        latest = latest_responses(previous.unionByName(batch.select(response_schema.fieldNames())))
        latest_table.write_version(latest, batch_id)
        try:
            loans.write_version(accepted_loans(latest_table.read_version(batch_id)), batch_id)
        except LoanFeedFailure:
            return

    run_until_caught_up(stream.writeStream.foreachBatch(sink), checkpoint)
    return loans.read_latest(schemas.STORED_LOAN)
