"""A warehouse of named tables, whole or with loans that fail."""

import pytest
from pyspark.sql import functions as F

from cardlake import schemas, session
from cardlake.plans import warehouse
from cardlake.plans.loading import feed_paths, load_card_warehouse, read_warehouse, write_accepted_warehouse
from cardlake.sources.feeds import Feeds


def test_profile_counts_values_exactly(spark):
    rows = [("a", 0.0, 1), ("A", -0.0, 1), (" a", None, 1), ("a", float("nan"), None), ("é", float("nan"), None)]
    table = spark.createDataFrame(rows, "text string, Amount double, n int")
    found = [tuple(r) for r in warehouse.profile_columns(table, "t").orderBy("POSITION").collect()]
    assert found == [("t", "TEXT", 1, 5, 0, 4), ("t", "AMOUNT", 2, 5, 1, 2), ("t", "N", 3, 5, 2, 1)]
    assert {tuple(r)[3:] for r in warehouse.profile_columns(table.limit(0), "t").collect()} == {(0, 0, 0)}


def test_card_tables_stay_when_loans_fail(spark, small_dir, tmp_path):
    failed = Feeds(spark, small_dir).loan_feed.selectExpr("fetch_id", "url", "fetched_at", "500 as status", "body")
    with pytest.raises(Exception, match="500|fail"):
        warehouse.build_warehouse(spark, *feed_paths(small_dir), failed, str(tmp_path), "cardlake_failed_loans")
    assert spark.table("cardlake_failed_loans.transactions").count() > 0
    assert spark.sql("SELECT count(*) FROM cardlake_failed_loans.loan_applications").first()[0] == 0


def test_load_sorts_a_small_part_of_a_large_feed_file_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 100_000)
    for name, schema in (("cardholders", schemas.RAW_CUSTOMER), ("branch_offices", schemas.RAW_BRANCH)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    known = {"TRANSACTION_ID": F.col("id"), "DAY": F.lit("1"), "MONTH": F.lit("2"), "YEAR": F.lit("2018"),
             "CREDIT_CARD_NO": F.sha1(F.col("id").cast("string")).substr(1, 16), "TRANSACTION_VALUE": F.lit(1.0)}
    rows = spark.range(0, 100_000, 1, 1).select(*(
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_TRANSACTION))
    rows.write.option("parquet.block.size", 100_000).parquet(f"{tmp_path}/card_transactions.parquet")
    load_card_warehouse(spark, *feed_paths(str(tmp_path)), f"{tmp_path}/loaded")
    for stored in (write_accepted_warehouse(Feeds(spark, str(tmp_path)), f"{tmp_path}/accepted"),
                   read_warehouse(spark, f"{tmp_path}/loaded")):
        files = stored.transactions.groupBy(F.input_file_name()).count().collect()
        assert sum(r["count"] for r in files) == 100_000 and max(r["count"] for r in files) <= 30_000
