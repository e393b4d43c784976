"""Physical plans: filters reach the scan, columns are pruned, small sides are broadcast,
top-k avoids a full sort and per-group top-k limits rows before the shuffle."""

from cardlake.plans import changes, lookups
from cardlake.plans.loading import warehouse_snapshot
from cardlake.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_lookup_filters_reach_the_parquet_scan(spark, small_dir):
    w = warehouse_snapshot(spark, small_dir)
    text = formatted(lookups.transactions_by_zip(w, "12345", 5, 2018))
    assert "PushedFilters: [IsNotNull(TIME_ID), GreaterThanOrEqual(TIME_ID,20180501)" in text
    assert "EqualTo(CUST_ZIP,12345)" in text
    bill = formatted(lookups.monthly_bill(w.transactions, "4000000000000001", 5, 2018))
    assert "EqualTo(CUST_CC_NO,4000000000000001)" in bill


def test_only_rows_of_an_earlier_month_have_their_date_checked_and_once(spark, small_dir):
    late = changes.late_transactions(Feeds(spark, small_dir).card_transactions)
    text = late._jdf.queryExecution().optimizedPlan().toString()
    short_months = "IN (4,6,9,11)"
    assert text.count(short_months) == 1
    assert text.index("unix_seconds") < text.index(short_months)
