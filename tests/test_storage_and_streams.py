"""Versioned tables, resumable loads, closures, JSON round trips and streaming restarts."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.functions.money import dollars
from cardlake.plans import loading
from cardlake.plans.loading import read_warehouse
from cardlake.sources.feeds import Feeds
from cardlake.sources.json_files import (read_json_array_elements, read_json_feed, write_json_arrays,
                                        write_json_lines)
from cardlake.sources.tables import TableStore, register_tables
from cardlake.streaming import common, jobs
from cardlake.streaming.common import BatchTable, landing_stream
from tests.compare import rows_equal


def scratch():
    return tempfile.mkdtemp(prefix="cardlake-test-")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_table_versions_stay_readable(spark):
    store = TableStore(spark, scratch())
    store.create("t", schemas.STORED_LOAN, key="APPLICATION_ID")
    assert store.read("t").count() == 0
    first = spark.createDataFrame([("A1", "Male", None, None, None, None, 1, None, None, "Y")], schemas.STORED_LOAN)
    store.write_version("t", first)
    store.write_version("t", first.filter(F.lit(False)))
    assert store.current_version("t") == 3
    assert store.read("t").count() == 0 and store.read("t", 2).count() == 1
    assert store.declaration("t")[1] == "APPLICATION_ID"
    store.append("t", first)
    assert store.read("t").count() == 1 and store.read("t", 2).count() == 1


def test_interrupted_load_resumes_to_the_single_run_result(spark, small_dir):
    paths = [f"{small_dir}/cardholders.parquet", f"{small_dir}/branch_offices.parquet",
             f"{small_dir}/card_transactions.parquet"]
    once = scratch()
    loading.load_card_warehouse(spark, *paths, once)
    resumed = scratch()
    with pytest.raises(Exception):
        loading.load_card_warehouse(spark, paths[0], paths[1], f"{small_dir}/no-such-feed.parquet", resumed)
    loading.load_card_warehouse(spark, *paths, resumed)
    a, b = read_warehouse(spark, once), read_warehouse(spark, resumed)
    for x, y in ((a.customers, b.customers), (a.branches, b.branches), (a.transactions, b.transactions)):
        assert rows_equal([tuple(r) for r in x.collect()], [tuple(r) for r in y.collect()]) is None
    before = {t: sorted_rows(df) for t, df in zip("cbt", (b.customers, b.branches, b.transactions))}
    counts = loading.load_card_warehouse(spark, *paths, resumed).collect()
    assert all(r["OUTCOME"] == "rejected" for r in counts)
    after = read_warehouse(spark, resumed)
    assert before == {t: sorted_rows(df) for t, df in zip("cbt", (after.customers, after.branches,
                                                                  after.transactions))}


def test_loaded_plus_rejected_equals_the_feeds(spark, odd_dir):
    counts = {}
    for r in loading.load_card_warehouse_job(spark, odd_dir).collect():
        counts[r["TABLE_NAME"]] = counts.get(r["TABLE_NAME"], 0) + r["ROW_COUNT"]
        assert (r["OUTCOME"] == "loaded") == (r["REASON"] is None)
        assert r["REASON"] is None or r["REASON"] in loading.REASONS
    feeds = Feeds(spark, odd_dir)
    assert counts == {"customers": feeds.cardholders.count(), "branches": feeds.branch_offices.count(),
                      "transactions": feeds.card_transactions.count()}


def test_json_round_trip_keeps_nulls_and_microseconds(spark):
    # Made-up transactions for the test, with nulls, a refund and non-Latin text.
    rows = [(1, "7", "1", "2018", "4000000000000001", 900000001, 5, "Grocery", 12.5,
             dt.datetime(2018, 1, 2, 3, 4, 5, 123456)),
            (2, None, "02", "2018", None, None, None, "Ünïcode ☂", -0.01, dt.datetime(2018, 1, 2, 3, 4, 5, 1)),
            (3, "1", "1", None, "x", 1, 1, None, None, dt.datetime(2018, 12, 31, 23, 59, 59, 999999))]
    raw = schemas.RAW_TRANSACTION
    df = spark.createDataFrame(rows, T.StructType([f for f in raw.fields if f.name != schemas.CORRUPT]))
    root = scratch()
    write_json_arrays(df, f"{root}/a", 2)
    write_json_lines(df, f"{root}/l", 2)
    want = sorted_rows(df)
    for path, multiline in ((f"{root}/a", True), (f"{root}/l", False)):
        back = read_json_feed(spark, path, raw, multiline).drop(schemas.CORRUPT)
        assert sorted_rows(back) == want


@pytest.mark.parametrize("n", [0, 1, 6, 7])
def test_json_files_are_cut_without_moving_rows(spark, n):
    df = spark.range(0, n, 1, 1).select("id", F.concat(F.lit("Gas "), "id").alias("t"))
    root = scratch()
    for write, name in ((write_json_arrays, "a"), (write_json_lines, "l")):
        write(df, f"{root}/{name}", 3)
        back = read_json_feed(spark, f"{root}/{name}", df.schema, name == "a")
        assert sorted_rows(back) == [(i, f"Gas {i}", None) for i in range(n)]
        files = [f for f in os.listdir(f"{root}/{name}") if f.startswith("part-")]
        assert len(files) == min(max(n, 1), 3) and all(f.endswith(".gz") for f in files)


def land(spark, df, landing, order, parts):
    staged = landing + "-staged"
    df.repartitionByRange(parts, order, "_seq").sortWithinPartitions(order, "_seq").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 1000
    return files, staged, base


def test_stream_ingest_survives_a_restart(spark, small_dir):
    w = loading.warehouse_snapshot(spark, small_dir)
    feed = Feeds(spark, small_dir).card_transactions.withColumn("_seq", F.monotonically_increasing_id())
    root = scratch()
    landing = f"{root}/landing"
    files, staged, base = land(spark, feed, landing, "RECEIVED_AT", 4)

    def drop(i):
        target = f"{landing}/arrival-{i:03d}.parquet"
        with open(f"{staged}/{files[i]}", "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (base + i, base + i))

    order = ("RECEIVED_AT", "_seq")
    for i in range(2):
        drop(i)
    jobs.ingest_transactions(spark, landing_stream(spark, landing, feed.schema), w.customers, w.branches,
                             f"{root}/out", f"{root}/ckpt", order).count()
    for i in range(2, len(files)):
        drop(i)
    restarted = jobs.ingest_transactions(spark, landing_stream(spark, landing, feed.schema), w.customers,
                                         w.branches, f"{root}/out", f"{root}/ckpt", order)
    one_go = scratch()
    single = jobs.ingest_transactions(spark, landing_stream(spark, landing, feed.schema), w.customers, w.branches,
                                      f"{one_go}/out", f"{one_go}/ckpt", order)
    got = sorted_rows(restarted)
    assert got == sorted_rows(single)
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    first = (feed.filter("_corrupt_record IS NULL AND TRANSACTION_ID IS NOT NULL")
             .groupBy("TRANSACTION_ID").agg(F.min_by("TRANSACTION_VALUE", F.struct("RECEIVED_AT", "_seq"))))
    kept_ids = set(ids)
    firsts = {r[0]: r[1] for r in first.collect() if r[0] in kept_ids}
    assert all(firsts[r[0]] == r[6] for r in got)


def test_array_feeds_isolate_the_bad_element(spark):
    # Made-up feed files for the test: one array with a mistyped value, one truncated file.
    root = scratch()
    os.makedirs(f"{root}/feed")
    with open(f"{root}/feed/a.json", "w") as f:
        f.write('[\n {"TRANSACTION_ID": 1, "DAY": "1", "TRANSACTION_VALUE": 2.5},\n'
                ' {"TRANSACTION_ID": 2, "TRANSACTION_VALUE": "12,50"},\n {"TRANSACTION_ID": 3}\n]')
    with open(f"{root}/feed/b.json", "w") as f:
        f.write('[ {"TRANSACTION_ID": 4')
    rows = [(r["TRANSACTION_ID"], r["TRANSACTION_VALUE"], r[schemas.CORRUPT] is not None)
            for r in read_json_array_elements(spark, f"{root}/feed", schemas.RAW_TRANSACTION).collect()]
    assert sorted(rows, key=repr) == sorted([(1, 2.5, False), (None, None, True), (3, None, False),
                                             (None, None, True)], key=repr)


def test_catalog_tables_follow_the_current_version(spark):
    store = TableStore(spark, scratch())
    store.create("loans", schemas.STORED_LOAN, key="APPLICATION_ID")
    register_tables(store, "cardlake_test", ["loans"])
    assert spark.table("cardlake_test.loans").count() == 0
    row = spark.createDataFrame([("A1", None, None, None, None, None, 1, None, None, "Y")], schemas.STORED_LOAN)
    store.write_version("loans", row)
    register_tables(store, "cardlake_test", ["loans"])
    assert spark.table("cardlake_test.loans").count() == 1


def test_dollar_labels(spark):
    df = spark.createDataFrame([(1234.5,), (0.4,), (None,), (-2500.0,)], "v double")
    assert [r[0] for r in df.select(dollars("v")).collect()] == ["$1,234", "$0", None, "$-2,500"]


def test_load_reads_json_array_feeds(spark, small_dir):
    feeds = Feeds(spark, small_dir)
    root = scratch()
    for name in ("cardholders", "branch_offices", "card_transactions"):
        write_json_arrays(feeds.table(name).filter("_corrupt_record IS NULL").drop("_corrupt_record"),
                          f"{root}/{name}", 2)
    counts = loading.load_card_warehouse(spark, f"{root}/cardholders", f"{root}/branch_offices",
                                         f"{root}/card_transactions", f"{root}/warehouse", feed_format="json_array")
    from_parquet = {(r[0], r[1], r[2]): r[3] for r in loading.load_card_warehouse_job(spark, small_dir).collect()
                    if r[2] != "corrupt"}
    assert {(r[0], r[1], r[2]): r[3] for r in counts.collect()} == from_parquet


def test_compacted_batch_tables_read_the_same(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = BatchTable(spark, scratch())
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 5)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    before = sorted_rows(table.read_totals(["k"], schema))
    assert table.compact(["k"], schema) == 1
    assert sorted_rows(table.read_totals(["k"], schema)) == before
    table.write_batch(spark.createDataFrame([("b", 7), ("c", 1)], schema), 2)
    assert sorted_rows(table.read_totals(["k"], schema)) == sorted([("a", 3), ("b", 8), ("c", 1), (None, 5)],
                                                                     key=repr)


def test_the_earliest_arrival_of_a_file_is_kept_whatever_its_place(spark, tmp_path):
    # Made-up transactions: copies of one id out of order in a file, and an earlier copy that comes in a later file.
    def row(i, hour, value):
        return (i, "1", "2", "2018", None, None, None, "Gas", value, dt.datetime(2018, 2, 1, hour), None)

    landing = f"{tmp_path}/landing"
    for rows in ([row(1, 11, 11.0), row(1, 10, 10.0), row(2, 12, 12.0)], [row(2, 9, 9.0), row(3, 9, 3.0)]):
        spark.createDataFrame(rows, schemas.RAW_TRANSACTION).coalesce(1).write.mode("append").parquet(landing)
        w = loading.Warehouse(*(spark.createDataFrame([], x) for x in (
            schemas.STORED_CUSTOMER, schemas.STORED_BRANCH, schemas.STORED_TRANSACTION)))
        kept = jobs.ingest_transactions(spark, landing_stream(spark, landing, schemas.RAW_TRANSACTION), w.customers,
                                        w.branches, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted((r.TRANSACTION_ID, r.TRANSACTION_VALUE) for r in kept.collect()) == [(1, 10.0), (2, 12.0), (3, 3.0)]


def test_the_parts_of_bursts_are_shuffled_once(spark):
    # Made-up parts: one burst over two stretches that came in two batches, and a lone transaction.
    at, half = dt.datetime(2018, 2, 1, 10, 20), 1_800_000_000
    parts = [("c1", 0, at, at, 2, 100, None), ("c1", 0, at, at, 1, 50, None),
             ("c1", half, at + dt.timedelta(minutes=30), at + dt.timedelta(minutes=30), 1, None, None),
             ("c1", 9 * half, at + dt.timedelta(hours=5), at + dt.timedelta(hours=5), 1, 7, None)]
    schema = "CUST_CC_NO string, _part long, FIRST_AT timestamp, LAST_AT timestamp, TRANSACTION_COUNT long, _cents decimal(38,0), _huge double"
    parts = [(*p[:5], None if p[5] is None else Decimal(p[5]), p[6]) for p in parts]
    found = jobs.card_bursts(spark.createDataFrame(parts, schema))
    assert [(r.TRANSACTION_COUNT, r.TOTAL_VALUE) for r in found.collect()] == [(4, 1.5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1


@pytest.mark.parametrize("small", [0, 100])
def test_first_arrivals_do_not_depend_on_the_size_of_the_batch(spark, monkeypatch, small):
    monkeypatch.setattr(common, "SMALL_BATCH", small)
    batch = spark.createDataFrame([(1, 5, "b"), (1, 4, "a"), (2, 1, "c"), (3, 1, "d")], "id long, at long, v string")
    seen = spark.createDataFrame([(2,), (9,)], "id long")
    firsts = common.first_arrivals(batch, seen, "id", ["at"])
    assert sorted(r.v for r in firsts.collect()) == ["a", "d"]
    assert ("strategy=broadcast" in firsts._jdf.queryExecution().optimizedPlan().toString()) == (small > 0)


def test_rows_whose_key_comes_once_are_not_shuffled(spark):
    batch = spark.createDataFrame([(1, 5, "b"), (1, 4, "a"), (2, 1, "c"), (3, 1, "d"), (None, 1, "e")], "id long, at long, v string")
    firsts = common.first_arrivals(batch, spark.createDataFrame([(2,), (None,)], "id long"), "id", ["at"])
    assert sorted(r.v for r in firsts.collect()) == ["a", "d", "e"]
    plan = firsts._jdf.queryExecution().sparkPlan()
    assert plan.nodeName() == "Union"
    single = plan.children().apply(0).toString()
    assert "BroadcastHashJoin" in single and "SortMergeJoin" not in single and "Aggregate" not in single


def test_late_arrivals_add_up_over_batches_without_stored_state(spark, tmp_path):
    # Made-up transactions of one month, one of them late, that come in two files.
    for received in (dt.datetime(2018, 2, 3), dt.datetime(2018, 2, 20)):
        row = (1, "1", "2", "2018", None, None, None, "Gas", 1.0, received, None)
        spark.createDataFrame([row], schemas.RAW_TRANSACTION).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        late = jobs.stream_late_arrivals(spark, landing_stream(spark, f"{tmp_path}/landing", schemas.RAW_TRANSACTION),
                                         f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [tuple(r) for r in late.collect()] == [(2018, 2, 2, 1, 50.0, 19)]
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
