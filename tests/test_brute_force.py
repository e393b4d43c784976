"""Queries without expected-result SQL, checked against plain-Python versions over collected
rows, stated bounds, or hand-built input."""

import datetime as dt
import math
import re
import unicodedata

from pyspark.sql import functions as F

from cardlake.plans import approx, graph, models
from cardlake.plans.loading import Warehouse, warehouse_snapshot
from cardlake.sources.http import fetch_endpoints

ALLOWED = ["first_name", "last_name", "middle_name", "credit_card_no", "full_street_address", "cust_city",
           "cust_state", "cust_country", "cust_zip", "cust_phone", "cust_email"]


def py_fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").lower()


def py_valid(field, value):
    if field == "credit_card_no":
        return re.fullmatch(r"[0-9]{16}", value) is not None
    if field == "cust_state":
        return re.fullmatch(r"[A-Z]{2}", value) is not None
    if field == "cust_country":
        return value in ("United States", "Canada", "Mexico")
    if field == "cust_zip":
        return re.fullmatch(r"[0-9]{5}", value) is not None
    if field == "cust_phone":
        return re.fullmatch(r"[0-9]{7}", "".join(c for c in value if c.isdigit())) is not None
    if field == "cust_email":
        return re.match(r"[^@]+@[^@]+\.[^@]", value) is not None
    return True


def py_screen(updates):
    if not updates:
        return "empty", None
    for u in updates:
        f = (u["field"] or "").lower() if u["field"] is not None else None
        if f == "ssn":
            return "ssn", None
        if f not in ALLOWED:
            return "unknown_field", None
        if u["value"] is None:
            return "null_value", None
        if not py_valid(f, u["value"]):
            return "invalid_value", None
    return None, {u["field"].lower() for u in updates}


def test_linked_groups_match_union_find(spark, mid_dir):
    w = warehouse_snapshot(spark, mid_dir)
    cust = w.customers.collect()
    parent = {c["SSN"]: c["SSN"] for c in cust}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=int)] = min(ra, rb, key=int)

    holders = {}
    for c in cust:
        for kind, value in (("card", c["CREDIT_CARD_NO"]), ("phone", c["CUST_PHONE"]),
                            ("email", c["CUST_EMAIL"].lower() if c["CUST_EMAIL"] else None)):
            if value is not None:
                holders.setdefault((kind, value), set()).add(c["SSN"])
    for t in w.transactions.filter("CUST_SSN IS NOT NULL AND CUST_CC_NO IS NOT NULL") \
            .select("CUST_SSN", "CUST_CC_NO").distinct().collect():
        holders.setdefault(("used", t["CUST_CC_NO"]), set()).add(t["CUST_SSN"])
    for members in holders.values():
        members = sorted(members)
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g, key=int), len(g)) for g in groups.values() if len(g) >= 2 for s in g}
    got = {r["SSN"]: (r["GROUP_ID"], r["GROUP_SIZE"]) for r in graph.linked_customer_groups(w).collect()}
    assert got == want


def test_approximations_stay_within_their_bounds(spark, mid_dir):
    tx = warehouse_snapshot(spark, mid_dir).transactions
    exact = {r[0]: r[1] for r in tx.filter("BRANCH_CODE IS NOT NULL").groupBy("BRANCH_CODE")
             .agg(F.count_distinct("CUST_CC_NO")).collect()}
    for r in approx.approx_distinct_cards_per_branch(tx).collect():
        e = exact[r["BRANCH_CODE"]]
        assert (r["APPROX_CARDS"] == e) if e <= 30 else abs(r["APPROX_CARDS"] - e) <= 0.05 * e
    values = {}
    for r in tx.filter("TRANSACTION_VALUE IS NOT NULL").select("TRANSACTION_TYPE", "TRANSACTION_VALUE").collect():
        values.setdefault(py_fold(r[0]), []).append(r[1])
    for r in approx.approx_value_quantiles(tx).collect():
        group = sorted(values[py_fold(r["TRANSACTION_TYPE"])])
        n = len(group)
        assert r["ROW_COUNT"] == n
        for q, v in ((0.5, r["P50"]), (0.9, r["P90"]), (0.99, r["P99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    carded = tx.filter("CUST_CC_NO IS NOT NULL")
    n = carded.count()
    counts = {r[0]: r[1] for r in carded.groupBy("CUST_CC_NO").count().collect()}
    heavy = {r[0]: r[1] for r in approx.approx_heavy_cards(tx, 0.001).collect()}
    assert all(c in heavy for c, k in counts.items() if k > 0.001 * n)
    assert all(counts[c] >= 0.0005 * n and abs(v - counts[c]) <= 0.0005 * n for c, v in heavy.items())


def test_sample_is_repeatable_and_close_to_the_fraction(spark, mid_dir):
    tx = warehouse_snapshot(spark, mid_dir).transactions
    a = approx.sample_transactions_by_type(tx, 0.05, seed=3)
    b = approx.sample_transactions_by_type(tx.repartition(7), 0.05, seed=3)
    ids = [r[0] for r in a.select("TRANSACTION_ID").collect()]
    assert sorted(ids) == sorted(r[0] for r in b.select("TRANSACTION_ID").collect())
    assert len(ids) == len(set(ids))
    sizes = {r[0]: r[1] for r in tx.groupBy(F.lower("TRANSACTION_TYPE")).count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy(F.lower("TRANSACTION_TYPE")).count().collect()}
    for t, n in sizes.items():
        assert abs(kept.get(t, 0) - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1


def test_fetch_endpoints_runs_an_injected_fetcher_on_the_executors(spark):
    endpoints = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "url string")
    fetched = fetch_endpoints(endpoints, lambda u: (200, f"[{u}]", None) if u == "a" else (404, None, "missing"))
    got = sorted((r["url"], r["status"], r["body"], r["ok"]) for r in fetched.collect())
    assert got == [("a", 200, "[a]", True), ("b", 404, None, False)]


def test_fetches_are_spread_over_tasks(spark):
    from pyspark import TaskContext

    endpoints = spark.createDataFrame([(f"u{i}",) for i in range(200)], "url string").coalesce(1)
    fetched = fetch_endpoints(endpoints, lambda u: (200, str(TaskContext.get().partitionId()), None), parallelism=6)
    assert len({r["body"] for r in fetched.collect()}) == 6


def card_transactions(spark, rows):
    """A warehouse of made-up transactions from (SSN, card, type, value)."""
    data = [(i, card, f"2018{1 + i % 12:02d}05", ssn, kind, value) for i, (ssn, card, kind, value) in enumerate(rows)]
    return Warehouse(None, None, spark.createDataFrame(
        data, "TRANSACTION_ID long, CUST_CC_NO string, TIME_ID string, CUST_SSN long, TRANSACTION_TYPE string, TRANSACTION_VALUE double"))


def test_segments_separate_planted_groups(spark):
    rows = [(ssn, "c", "Gas.Oil" if ssn < 10 else "bills", 50.0 + ssn) for ssn in range(20) for _ in range(3)]
    rows += [(3, "c", "GAS.OIL", 1.0), (4, "c", None, 9.0), (None, "c", "bills", 1.0), (5, "c", "Gas.Oil", None)]
    found = {r["SSN"]: r for r in models.customer_spend_segments(card_transactions(spark, rows), k=2).collect()}
    assert set(found) == set(range(20))
    assert {found[i]["SEGMENT"] for i in range(10)} != {found[i]["SEGMENT"] for i in range(10, 20)}
    assert len({found[i]["SEGMENT"] for i in range(10)}) == len({found[i]["SEGMENT"] for i in range(10, 20)}) == 1
    assert [tuple(t) for t in found[3]["SPEND_BY_TYPE"]] == [("GAS.OIL", 160.0)]
    assert (found[3]["TRANSACTION_COUNT"], found[4]["TRANSACTION_COUNT"], found[0]["ACTIVE_MONTHS"]) == (4, 4, 3)
    assert [tuple(t) for t in found[4]["SPEND_BY_TYPE"]] == [("GAS.OIL", 162.0)]  # a group has one name for all customers


def test_segments_tell_every_two_types_apart(spark):
    rows = [(ssn, "c", "EDUCATION" if ssn < 10 else "HEALTHCARE", 50.0) for ssn in range(20) for _ in range(3)]
    rows += [(20, "c", None, 1.0)]
    # The months follow from the order of the rows; equal ones leave only the type to tell customers apart.
    w = card_transactions(spark, rows)
    w = Warehouse(None, None, w.transactions.withColumn("TIME_ID", F.lit("20180105")))
    found = {r["SSN"]: r["SEGMENT"] for r in models.customer_spend_segments(w, k=3).collect()}
    assert len(found) == 21
    first, second = ({found[i] for i in own} for own in (range(10), range(10, 20)))
    assert len(first) == len(second) == 1 and first != second


def test_planted_outlier_is_the_only_anomaly(spark):
    rows = [(1, "busy", "Gas", 20.0 + i % 9) for i in range(90)] + [(1, "busy", "Gas", 900.0), (2, "new", "Gas", 5.0), (2, "new", "Gas", 900.0)]
    scores = models.transaction_anomaly_scores(card_transactions(spark, rows)).collect()
    assert len(scores) == len(rows)
    assert [(r["CUST_CC_NO"], r["TRANSACTION_VALUE"]) for r in scores if r["IS_ANOMALY"]] == [("busy", 900.0)]


def test_segments_scores_and_forecast_are_well_formed(spark, small_dir):
    w = warehouse_snapshot(spark, small_dir)
    active = {r[0] for r in w.transactions.filter("CUST_SSN IS NOT NULL").select("CUST_SSN").distinct().collect()}
    segments = models.customer_spend_segments(w, k=4).collect()
    assert {r["SSN"] for r in segments} == active and len(segments) == len(active)
    assert all(0 <= r["SEGMENT"] < 4 for r in segments)
    scores = models.transaction_anomaly_scores(w, threshold=6.0).collect()
    assert len(scores) == w.transactions.filter("CUST_CC_NO IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL").count()
    assert all(r["ANOMALY_SCORE"] >= 0 and (not r["IS_ANOMALY"] or r["ANOMALY_SCORE"] > 6.0) for r in scores)
    forecast = models.monthly_spend_forecast(w).collect()
    types = {py_fold(r[0]) for r in w.transactions.select("TRANSACTION_TYPE").distinct().collect()}
    assert {py_fold(r["TRANSACTION_TYPE"]) for r in forecast} == types
    assert all(1 <= r["MONTH"] <= 12 and r["FORECAST_COUNT"] >= 0 for r in forecast)
