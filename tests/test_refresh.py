"""Refreshed reports against the same reports computed from whole tables."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from cardlake.plans import merging, refresh
from cardlake.plans.loading import Warehouse
from cardlake.sources.tables import PART, TableStore
from tests.compare import  spark_rows


def merged(spark, root, feeds, transactions):
    merging.merge_card_feeds(spark, root, feeds.cardholders, feeds.branch_offices, transactions, 4)
    store = TableStore(spark, root)
    return Warehouse(*(store.read(t) for t in ("customers", "branches", "transactions")))


def test_transactions_of_closed_accounts_are_found_in_one_scan(spark, tmp_path):
    stored = [(1, "1", 10), (2, "1", 20), (3, "2", 10), (4, None, 10), (5, "2", None), (6, None, None), (7, "3", 30)]
    spark.createDataFrame(stored, "TRANSACTION_ID long, CUST_SSN string, BRANCH_CODE long").write.parquet(f"{tmp_path}/stored")
    people, offices = spark.createDataFrame([("1",)], "SSN string"), spark.createDataFrame([(10,)], "BRANCH_CODE long")
    gone = refresh._orphans(spark.read.parquet(f"{tmp_path}/stored"), people, offices)
    assert sorted(tuple(r) for r in gone.collect()) == [(1, "1", 10), (2, "1", 20), (3, "2", 10), (4, None, 10)]
    assert gone._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_the_parts_of_a_table_that_have_rows_are_known_without_a_job(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    store.create("cards", T.StructType([T.StructField("id", T.LongType())]), "id", 4)
    rows = spark.range(3)
    parts = store.parts_of("cards", rows)
    collect = type(rows).collect

    def only_logs(df):
        assert df.columns != [PART]
        return collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(rows), "collect", only_logs)
        store.write_parts("cards", rows, range(4))
    assert sorted(store.part_folders("cards")) == sorted(parts)
    store.write_parts("cards", rows.limit(0), range(4))
    assert store.part_folders("cards") == {} and store.read("cards").isEmpty()


def test_large_values_leave_no_trace(spark):
    rows = spark.createDataFrame([(s, "Gas", "20180101", "1", 1, v) for s, v in [(1, 1e36), (1, 3e30), (1, 0.125), (-1, 1e36), (-1, 3e30)]],
                                 "_sign int, TRANSACTION_TYPE string, TIME_ID string, CUST_SSN string, BRANCH_CODE long, TRANSACTION_VALUE double")
    left = refresh.transaction_totals(rows).filter("rows <> 0 and kind = 'customer'")
    assert [(r.rows, r.valued, int(r.cents), r.large) for r in left.collect()] == [(1, 1, 13, None)]
