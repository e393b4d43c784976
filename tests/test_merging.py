"""Merging deliveries into tables that are split by key."""

import datetime as dt

from cardlake import schemas
from cardlake.plans import merging
from cardlake.sources.feeds import Feeds
from cardlake.sources.tables import TableStore
from tests.compare import spark_rows

COLUMNS = {schema: [f.name for f in schema.fields] for schema in (schemas.RAW_CUSTOMER, schemas.RAW_BRANCH)}


def delivery(spark, transactions, people=(), branches=()):
    """Made-up feeds; a transaction is (id, value, minute of arrival) and further columns by name."""
    table = lambda rows, schema: spark.createDataFrame([tuple(r.get(f) for f in COLUMNS[schema]) for r in rows], schema)
    arrived = [(key, "7", "2", "2018", "4000", more.get("ssn"), more.get("branch"), "Gas", float(value),
                minute and dt.datetime(2018, 3, 1, 0, minute), None) for key, value, minute, more in transactions]
    return (table(people, schemas.RAW_CUSTOMER), table(branches, schemas.RAW_BRANCH),
            spark.createDataFrame(arrived, "TRANSACTION_ID long, DAY string, MONTH string, YEAR string, CREDIT_CARD_NO string, CUST_SSN long, "
                                           "BRANCH_CODE long, TRANSACTION_TYPE string, TRANSACTION_VALUE double, RECEIVED_AT timestamp, "
                                           "_corrupt_record string"))


def values(transactions):
    return {r.TRANSACTION_ID: r.TRANSACTION_VALUE for r in transactions.collect()}


def files(store):
    return {part: sorted(store.read_parts(merging.TRANSACTIONS, [part]).inputFiles()) for part in store.part_folders(merging.TRANSACTIONS)}


def test_later_deliveries_rewrite_only_their_parts(spark, tmp_path):
    root = str(tmp_path)
    first = [(i, i, 10, {}) for i in range(1, 40)] + [(50, 1, 5, {}), (50, 2, 5, {}), (51, 9, None, {}), (51, 8, 3, {}), (1, 1, 10, {})]
    merged = merging.merge_card_feeds(spark, root, *delivery(spark, first), parts=8)
    expected = {i: float(i) for i in range(1, 40)} | {51: 8.0}
    assert values(merged) == expected
    store = TableStore(spark, root)
    before = files(store)
    assert len(before) == 8 and spark.read.parquet(f"{root}/_conflicts/transactions").select("TRANSACTION_ID", "ROWS").collect() == [(50, 2)]

    # Newer replaces, older does not, a different row of the same moment is a conflict, and a new id is added.
    second = [(3, 300, 11, {}), (4, 400, 9, {}), (3, 299, 10, {}), (5, 500, 10, {}), (6, 600, 12, {"ssn": 1})]
    merged = merging.merge_card_feeds(spark, root, *delivery(spark, second), parts=8)
    assert values(merged) == expected | {3: 300.0}
    store = TableStore(spark, root)
    touched = set(store.parts_of(merging.TRANSACTIONS, spark.createDataFrame([(3,), (4,), (5,)], "TRANSACTION_ID long")))
    after = files(store)
    assert {part for part in before if before[part] != after[part]} == touched and len(touched) < 8
    assert (5, 2) in map(tuple, spark.read.parquet(f"{root}/_conflicts/transactions").select("TRANSACTION_ID", "ROWS").collect())
    rejected = spark.read.parquet(f"{root}/_quarantine/transactions")
    assert [(r.TRANSACTION_ID, r.REASON) for r in rejected.collect()] == [(6, "unknown_customer")]

    # The missing customer arrives, and the transaction is sent again.
    person = [{"SSN": 1, "FIRST_NAME": "ann"}]
    merged = merging.merge_card_feeds(spark, root, *delivery(spark, second[-1:], person), parts=8)
    assert values(merged) == expected | {3: 300.0, 6: 600.0}
    assert values(store.read(merging.TRANSACTIONS, 2)) == expected


def test_merging_the_feeds_again_changes_nothing(spark, small_dir, tmp_path):
    feeds = Feeds(spark, small_dir)
    once = sorted(spark_rows(merging.merge_card_feeds(spark, str(tmp_path), feeds.cardholders, feeds.branch_offices, feeds.card_transactions, 4)), key=str)
    again = merging.merge_card_feeds(spark, str(tmp_path), feeds.cardholders, feeds.branch_offices, feeds.card_transactions, 4)
    assert sorted(spark_rows(again), key=str) == once


def test_empty_feeds(spark, tmp_path):
    assert merging.merge_card_feeds(spark, str(tmp_path), *delivery(spark, [])).isEmpty()


def test_newest_rows_are_shuffled_once(spark):
    # Made-up rows: an old one, equal copies of a newer one, and two different ones of the same moment.
    rows = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (2, 5, "a"), (2, 5, "b")], "id long, at long, v string")
    newest = merging.newest_rows(rows, "id", "at")
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in newest.collect()) == [(1, 2, "new", 1), (2, 5, "a", 2), (2, 5, "b", 2)]
