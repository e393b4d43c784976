"""Two deliveries into one warehouse against the same rules in plain Python."""

import datetime as dt
from collections import Counter

import pytest

from cardlake import schemas
from cardlake.operators import cleaning
from cardlake.plans import deliveries
from cardlake.sources.feeds import Feeds
from cardlake.sources.tables import TableStore
from tests.compare import data_dir, rows_equal, spark_rows

CUTOFF = dt.datetime(2018, 7, 1)


def accepted(rows, key, widths, stored, parents=None):
    """(accepted rows, rows whose customer or branch is missing) of one delivery."""
    seen = Counter(r[key] for r in rows if r[key] is not None)
    good = [r for r in rows if r["_corrupt_record"] is None and r[key] is not None and seen[r[key]] == 1 and r[key] not in stored
            and all(r[c] is None or len(r[c]) <= w for c, w in widths.items())]
    known = lambda r: all(r[c] is None or r[c] in keys for c, keys in (parents or {}).items())
    return [r for r in good if known(r)], [r for r in good if not known(r)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_second_delivery_of_the_feeds(spark, scale):
    feeds = Feeds(spark, data_dir(scale))
    rows = lambda df: [r.asDict() for r in df.collect()]
    people = rows(cleaning.clean_customers(feeds.cardholders, ["_corrupt_record"]))
    branches = rows(cleaning.clean_branches(feeds.branch_offices, ["_corrupt_record"]))
    bought = rows(cleaning.clean_transactions(feeds.card_transactions, ["_corrupt_record", "RECEIVED_AT"]))
    codes = {r["BRANCH_CODE"] for r in accepted(branches, "BRANCH_CODE", schemas.BRANCH_WIDTHS, ())[0]}
    ssns, ids, waiting, stored = set(), set(), [], []
    for second in (False, True):
        new = [r for r in people if (r["LAST_UPDATED"] is not None and r["LAST_UPDATED"] >= CUTOFF) == second]
        ssns |= {r["SSN"] for r in accepted(new, "SSN", schemas.CUSTOMER_WIDTHS, ssns)[0]}
        new = [r | {"RETRIED": False} for r in bought if (r["RECEIVED_AT"] >= CUTOFF) == second]
        stored, waiting = accepted(new + [r | {"RETRIED": True} for r in waiting], "TRANSACTION_ID", schemas.TRANSACTION_WIDTHS, ids,
                                   {"CUST_SSN": ssns, "BRANCH_CODE": codes})
        ids |= {r["TRANSACTION_ID"] for r in stored}
    expected = [tuple(r[c] for c in [*schemas.TRANSACTION_COLUMNS, "RETRIED"]) for r in stored]
    assert any(r[-1] for r in expected) and not all(r[-1] for r in expected)
    assert rows_equal(spark_rows(deliveries.incremental_card_load_job(spark, data_dir(scale))), expected) is None


def test_small_deliveries_touch_few_files(spark, small_dir, tmp_path):
    feeds, root = Feeds(spark, small_dir), str(tmp_path)
    nobody, nowhere = feeds.cardholders.limit(0), feeds.branch_offices.limit(0)
    free = feeds.card_transactions.filter("_corrupt_record is null and TRANSACTION_ID is not null").dropDuplicates(["TRANSACTION_ID"]) \
        .selectExpr("TRANSACTION_ID", "'1' as DAY", "'2' as MONTH", "'2018' as YEAR", "CREDIT_CARD_NO", "cast(null as long) as CUST_SSN",
                    "cast(null as long) as BRANCH_CODE", "'Gas' as TRANSACTION_TYPE", "1.0 as TRANSACTION_VALUE", "RECEIVED_AT", "_corrupt_record")
    ids = [r[0] for r in free.select("TRANSACTION_ID").orderBy("TRANSACTION_ID").limit(200).collect()]
    old, new = (free.filter(free.TRANSACTION_ID.isin(x)) for x in (ids[:199], [ids[0], ids[199]]))
    assert deliveries.load_delivery(spark, root, nobody, nowhere, old, parts=16).count() == 199
    before = TableStore(spark, root).part_folders("transactions")
    assert [r.TRANSACTION_ID for r in deliveries.load_delivery(spark, root, nobody, nowhere, new, parts=16).collect()] == [ids[199]]
    after = TableStore(spark, root).part_folders("transactions")
    assert sum(after[p] != before.get(p) for p in after) == 1 and TableStore(spark, root).read("transactions").count() == 200
