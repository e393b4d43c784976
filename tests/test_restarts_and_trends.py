from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cardlake.plans import graph, models
from cardlake.plans.loading import warehouse_snapshot
from cardlake.sources.tables import TableStore


def test_a_write_that_stops_before_its_log_entry_can_be_repeated(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.create("t", spark.range(1).schema, "id")

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_commit", stopped)
    with pytest.raises(RuntimeError):
        store.write_version("t", spark.range(5))
    again = TableStore(spark, str(tmp_path))
    assert again.read("t").count() == 0
    assert again.write_version("t", spark.range(7)) == 2
    assert TableStore(spark, str(tmp_path)).read("t").count() == 7 and again.read("t", 1).count() == 0


def test_reports_see_feed_files_that_arrive_later(spark, small_dir, tmp_path):
    for name in ("cardholders", "branch_offices"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    tx = spark.read.parquet(f"{small_dir}/card_transactions.parquet")
    early = F.coalesce(F.col("TRANSACTION_ID") % 2 == 0, F.lit(True))
    tx.filter(early).write.parquet(f"{tmp_path}/card_transactions.parquet")
    first = warehouse_snapshot(spark, str(tmp_path)).transactions
    assert warehouse_snapshot(spark, str(tmp_path)).transactions.inputFiles() == first.inputFiles()
    tx.filter(~early).write.mode("append").parquet(f"{tmp_path}/card_transactions.parquet")
    whole = warehouse_snapshot(spark, small_dir).transactions.count()
    assert first.count() < whole == warehouse_snapshot(spark, str(tmp_path)).transactions.count()


def test_a_long_chain_of_customers_is_one_group(spark):
    rows = [(f"{100000000 + i}", "phone", str(j)) for i in range(1200) for j in (i, i + 1)]
    labels = graph.connected_labels(spark.createDataFrame(rows, "SSN string, KIND string, VALUE string"))
    assert [tuple(r) for r in labels.groupBy("LABEL").count().collect()] == [(100000000, 1200)]


def test_forecast_continues_a_trend_and_counts_empty_months(spark, small_dir):
    w = warehouse_snapshot(spark, small_dir)
    # Made up for the test: one, two, ... twelve sales a month, and a type that stops after its first month.
    rows = [(f"2017{m:02d}15", "Gas", 2.0) for m in range(1, 13) for _ in range(m)] + [("20171015", "Toys", 6.0)]
    own = spark.createDataFrame(rows, "TIME_ID string, TRANSACTION_TYPE string, TRANSACTION_VALUE double")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in w.transactions.schema if f.name not in own.columns]
    found = {r.TRANSACTION_TYPE: r for r in
             models.monthly_spend_forecast(replace(w, transactions=own.select("*", *others))).collect()}
    gas, toys = found["Gas"], found["Toys"]
    assert (gas.YEAR, gas.MONTH, gas.BASED_ON_MONTHS) == (toys.YEAR, toys.MONTH, 12) == (2018, 1, 12)
    assert abs(gas.FORECAST_COUNT - 13) < 1e-9 and abs(gas.FORECAST_VALUE - 26) < 1e-9
    assert toys.BASED_ON_MONTHS == 3 and toys.FORECAST_COUNT == 0
