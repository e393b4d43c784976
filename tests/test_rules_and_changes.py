"""Column rules with planted faults, changes between loan responses, and late transactions, on rows made up for the tests."""

import datetime as dt
import json

from cardlake.plans.changes import late_transactions
from cardlake.plans.loan_changes import loan_feed_changes
from tests.compare import spark_rows


def test_changes_between_successive_usable_responses(spark):
    def body(*applications):
        return json.dumps([{"Application_ID": i, "Gender": g, "Credit_History": c} for i, g, c in applications])

    days = iter(range(1, 20))
    rows = [(fetch, url, dt.datetime(2020, 1, next(days)), status, text) for fetch, url, status, text in [
        (9, "a", 200, body(("L1", "Male", 1), ("L2", None, 0), ("L3", "Male", 1), (None, "Male", 1))),
        (8, "a", 500, body(("L9", "Male", 1))), (7, "a", 200, "{}"), (6, "b", 200, body(("L1", "Female", 1))),
        # L1 changes twice, L2 goes, L3 is unclear, L4 comes twice alike, L5 does not parse.
        (5, "a", 200, body(("L1", "male", None), ("L3", "Male", 1), ("L3", "Male", 0), ("L4", "Male", 1), ("L4", "Male", 1), ("L5", "Male", "x"))),
        (4, "a", 200, body(("L3", "Male", 1), ("L4", "Male", 1), ("L1", "male", None))), (3, "a", 200, "[]")]]
    responses = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, body string")
    assert set(spark_rows(loan_feed_changes(responses))) == {
        (5, "L1", "changed", "Gender", "Male", "male"), (5, "L1", "changed", "Credit_History", "1", None),
        (5, "L2", "removed", None, None, None), (5, "L4", "added", None, None, None),
        *((3, i, "removed", None, None, None) for i in ("L1", "L3", "L4"))}
    assert loan_feed_changes(responses.limit(0)).isEmpty()


def test_late_transactions_are_received_after_the_month_of_a_real_date(spark):
    new_year = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    before = new_year - dt.timedelta(microseconds=1)
    rows = [(1, "2018", "12", "31", new_year), (2, "2018", "12", "1", before), (3, "2018", "11", "30", before),
            # No month bills these: impossible, incomplete or unreadable dates, and a year that starts with a sign.
            (4, "2018", "2", "30", new_year), (5, "2018", "13", "1", new_year), (6, "2018", None, "1", new_year),
            (7, "201x", "1", "1", new_year), (8, "+201", "1", "1", new_year), (9, "0", "1", "1", new_year),
            (10, "2019", "1", "1", before), (11, "2018", "1", "1", None), (None, "2018", "1", "1", new_year), (3, "2018", "11", "30", before)]
    feed = spark.createDataFrame([(i, y, m, d, "4000", 1, 1, "Gas", 1.0, at) for i, y, m, d, at in rows],
                                 "TRANSACTION_ID long, YEAR string, MONTH string, DAY string, CREDIT_CARD_NO string, CUST_SSN long, "
                                 "BRANCH_CODE long, TRANSACTION_TYPE string, TRANSACTION_VALUE double, RECEIVED_AT timestamp")
    assert sorted(spark_rows(late_transactions(feed)), key=str) == [(1,), (3,), (3,), (None,)]
