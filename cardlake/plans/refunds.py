"""Which earlier charge each refund pays back.

Charges and refunds of one card and transaction type stream through a task in time order.
The task keeps the charges not yet refunded by their amount, so each refund finds its charge by
bisection. Cards and types without any refund are left out before the shuffle.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.relational import join_small, with_group_label
from cardlake.plans.loading import warehouse_snapshot

RESULT = "REFUND_ID long, CUST_CC_NO string, REFUND_VALUE double, CHARGE_ID long, CHARGE_VALUE double"


def whole_cents(value: float) -> int:
    """A finite value of any size in cents, rounded half-up from its shortest decimal form."""
    return int((Decimal(repr(value)) * 100).to_integral_value(ROUND_HALF_UP))


def _matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("REFUND_ID", pa.int64()), ("CUST_CC_NO", pa.string()), ("REFUND_VALUE", pa.float64()),
                        ("CHARGE_ID", pa.int64()), ("CHARGE_VALUE", pa.float64())])
    group, amounts, open_charges = None, [], {}
    for batch in batches:
        found = []
        for card, kind, key, value in zip(*(batch.column(c).to_pylist() for c in ("CUST_CC_NO", "_label", "TRANSACTION_ID", "TRANSACTION_VALUE"))):
            if (card, kind) != group:
                group, amounts, open_charges = (card, kind), [], {}
            cents = whole_cents(value)
            if cents > 0:
                if cents not in open_charges:
                    insort(amounts, cents)
                open_charges.setdefault(cents, []).append((key, value))
            elif cents < 0:
                at = bisect_left(amounts, -cents)
                charge = None, None
                if at < len(amounts):
                    # Of equal amounts the last one to arrive in the stream is the latest.
                    charge = open_charges[amounts[at]].pop()
                    if not open_charges[amounts[at]]:
                        del open_charges[amounts.pop(at)]
                found.append((key, card, value, *charge))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*found)) or [[]] * len(schema), schema)], schema=schema)


def refund_matching(transactions: DataFrame) -> DataFrame:
    """(REFUND_ID, CUST_CC_NO, REFUND_VALUE, CHARGE_ID, CHARGE_VALUE) for every refund, a value below zero cents.

    A charge fits if it has the same card and type (ignoring case and accents), is not later as text, and is at least as
    large. Refunds choose by date, then id; each takes the smallest charge left that fits, of equal ones the latest. A
    refund without one, or with no card, type or date, has a null charge. Null and non-finite values take no part.
    """
    size = F.abs("TRANSACTION_VALUE")
    finite = transactions.filter(size < float("inf")).select("TRANSACTION_ID", "TIME_ID", "CUST_CC_NO", "TRANSACTION_TYPE", "TRANSACTION_VALUE")
    whole = F.col("TIME_ID").isNotNull() & F.col("CUST_CC_NO").isNotNull() & F.col("TRANSACTION_TYPE").isNotNull()
    back = F.col("TRANSACTION_VALUE") < 0
    labelled = with_group_label(finite.filter(whole), "TRANSACTION_TYPE")
    pairs = labelled.filter(back).select("CUST_CC_NO", "_label").distinct()
    group = ["CUST_CC_NO", "_label"]
    streams = (join_small(labelled, pairs, group, "left_semi").withColumn("_back", back).repartition(*group)
               .sortWithinPartitions(*group, "TIME_ID", "_back", "TRANSACTION_ID"))
    alone = finite.filter(~whole & (F.col("TRANSACTION_VALUE") <= -0.005)).select(
        F.col("TRANSACTION_ID").alias("REFUND_ID"), "CUST_CC_NO", F.col("TRANSACTION_VALUE").alias("REFUND_VALUE"),
        F.lit(None).cast("long").alias("CHARGE_ID"), F.lit(None).cast("double").alias("CHARGE_VALUE"))
    return streams.select(*group, "TRANSACTION_ID", "TRANSACTION_VALUE").mapInArrow(_matched, RESULT).unionByName(alone)


def refund_matching_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return refund_matching(warehouse_snapshot(spark, feed_dir).transactions)
