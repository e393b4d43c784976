"""Column functions and cleaning rules on small hand-built rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from cardlake.functions import dates, money, text
from cardlake.operators import cleaning
from cardlake.operators.relational import date_text_extremes
from cardlake import schemas


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_space_title_keeps_spaces_and_lowers_the_rest(spark):
    got = one_col(spark, ["o'bRIEN", "mary-ann", "de la CRUZ ", "  ana", None, "élodie"], text.space_title)
    assert got == ["O'brien", "Mary-ann", "De La Cruz ", "  Ana", None, "Élodie"]


def test_word_title_starts_every_letter_run(spark):
    got = one_col(spark, ["o'bRIEN", "mary-ann", "5th ave, 2b", "", None, "ÉLAN-été"], text.word_title)
    assert got == ["O'Brien", "Mary-Ann", "5Th Ave, 2B", "", None, "Élan-Été"]


def test_customer_and_branch_phone_layouts_cut_and_keep_nulls(spark):
    assert one_col(spark, ["5550123", "2125550100", "55", None], text.customer_phone) == \
        ["555-0123", "212-5550", "55-", None]
    assert one_col(spark, ["2125550100", "212555010099", "21255", None], text.branch_phone) == \
        ["(212)555-0100", "(212)555-0100", "(212)55-", None]


def test_standard_phone_rewrites_only_seven_digit_values(spark):
    got = one_col(spark, ["(555) 01.23", "2125550100", "555-01", None, "555٠123"], text.standard_phone)
    assert got == ["555-0123", "2125550100", "555-01", None, "555٠123"]


def test_time_id_pads_cuts_and_keeps_impossible_dates(spark):
    df = spark.createDataFrame([("2018", "2", "7"), ("2018", "02", "30"), ("2018", "2", "123"), ("2018", "2", None)],
                               "y string, m string, d string")
    got = [r[0] for r in df.select(dates.time_id("y", "m", "d")).collect()]
    assert got == ["20180207", "20180230", "20180212", None]


def test_period_bounds_handle_leap_years_december_and_refusals(spark):
    df = spark.createDataFrame([(2020, 2), (1900, 2), (2018, 12), (2000, 2), (2018, 0), (2018, 13), (0, 5),
                                (2100, 1), (1, 1)], "y int, m int")
    lo, hi = dates.period_bounds("y", "m", 2030)
    got = [tuple(r) for r in df.select(lo, hi).collect()]
    assert got == [("20200201", "20200229"), ("19000201", "19000228"), ("20181201", "20181231"),
                   ("20000201", "20000229"), (None, None), (None, None), (None, None), (None, None),
                   ("00010101", "00010131")]


def test_billing_month_is_decided_by_text_bounds(spark):
    df = spark.createDataFrame([("20180215",), ("20180230",), ("20180200",), (None,), ("2018021",), ("2a180101",),
                                ("20181231",)], "t string")
    y, m = dates.billing_year_month("t", 2030)
    got = [tuple(r) for r in df.select(y, m).collect()]
    # '2018021' sorts between '20180201' and '20180228', so the text rule bills it in February.
    assert got == [(2018, 2), (None, None), (None, None), (None, None), (2018, 2), (None, None), (2018, 12)]


def test_real_date_rejects_impossible_and_malformed(spark):
    got = one_col(spark, ["20180228", "20180229", "20200229", "2018021", None, "20181301"], dates.real_date)
    assert got == [dt.date(2018, 2, 28), None, dt.date(2020, 2, 29), None, None, None]


def test_money_rounds_half_up_from_the_shortest_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (27.974999999999998,), (-2.675,), (None,), (0.125,)], "v double")
    assert [r[0] for r in df.select(money.cents("v")).collect()] == [101, 2797, -268, None, 13]
    assert df.agg(money.money_sum("v")).first()[0] == round(1.01 + 27.97 - 2.68 + 0.13, 2)
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(money.money_sum("v")).first()[0] is None
    assert empty.agg(money.money_sum_or_zero("v")).first()[0] == 0.0


def test_money_sums_every_finite_value(spark):
    rows = [("a", 1e35), ("a", 1e37), ("b", 1e300), ("b", 0.1), ("c", -1e26), ("c", 1e26), ("c", 0.1), ("c", 0.2), ("d", 1e24), ("d", 1e24),
            ("e", float("nan")), ("e", float("inf")), ("e", None), ("f", None), ("f", float("nan")), ("f", 2.5)]
    df = spark.createDataFrame(rows, "k string, v double")
    expected = {"a": 1e35 + 1e37, "b": 1e300, "c": 0.3, "d": 2e24, "e": None, "f": 2.5}
    assert dict(map(tuple, df.groupBy("k").agg(money.money_sum("v")).collect())) == expected
    twice = df.groupBy("k", F.col("v") > 1).agg(*money.partial_sums("v")).groupBy("k").agg(money.summed())
    assert dict(map(tuple, twice.collect())) == expected


def test_blind_equality_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Healthcare",), ("HEALTHCARE",), ("healthcäre",), (" Healthcare ",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(text.blind_equals("t", "healthcare")).collect()]
    assert got == [True, True, True, False, None]


def test_clean_customers_layout(spark):
    # Made-up customer record for the test.
    raw = spark.createDataFrame(
        [(20, "ada", "LEE", "o'bRIEN", "4000000000000020", "12", "Elm Street", "Town", "NY", "United States",
          "12345", "2125550100", "a@b.c", dt.datetime(2018, 4, 21, 12, 0), None),
         (None, None, None, None, None, None, "Elm Street", None, None, None, None, None, None, None, "{bad")],
        schemas.RAW_CUSTOMER)
    rows = cleaning.clean_customers(raw).collect()
    assert rows[0]["SSN"] == "20" and rows[0]["FIRST_NAME"] == "Ada" and rows[0]["LAST_NAME"] == "O'brien"
    assert rows[0]["MIDDLE_NAME"] == "lee" and rows[0]["FULL_STREET_ADDRESS"] == "Elm Street, 12"
    assert rows[0]["CUST_PHONE"] == "212-5550"
    assert rows[1]["FULL_STREET_ADDRESS"] is None and rows[1]["SSN"] is None
    assert cleaning.clean_customers(raw).columns == schemas.CUSTOMER_COLUMNS


def test_clean_branches_defaults_only_null_zips(spark):
    raw = spark.createDataFrame([(1, None, None, None, None, None, "2125550100", None, None),
                                 (2, None, None, None, None, "", None, None, None),
                                 (3, None, None, None, None, "1234", "555", None, None)], schemas.RAW_BRANCH)
    got = [(r["BRANCH_ZIP"], r["BRANCH_PHONE"]) for r in cleaning.clean_branches(raw).collect()]
    assert got == [("99999", "(212)555-0100"), ("", None), ("1234", "(555)-")]


def test_date_text_extremes_are_exact_for_odd_texts(spark):
    rows = [("a", "20180105"), ("a", "00010101"), ("a", None), ("a", "2018010x"), ("b", None), ("c", "9"),
            ("c", "20170101"), ("d", "20191231")]
    df = spark.createDataFrame(rows, "k string, t string")
    got = {r["k"]: (r["lo"], r["hi"], r["n"]) for r in
           date_text_extremes(df, ["k"], "t", "lo", "hi", [F.count(F.lit(1)).alias("n")]).collect()}
    want = {}
    for k, t in rows:
        lo, hi, n = want.get(k, (None, None, 0))
        if t is not None:
            lo = t if lo is None else min(lo, t)
            hi = t if hi is None else max(hi, t)
        want[k] = (lo, hi, n + 1)
    assert got == want


def test_date_of_parts_reads_whole_numbers(spark):
    df = spark.createDataFrame([("2018", "2", "123"), ("2018", "02", "28"), ("2018", "2", "30"), ("2020", "2", "29"),
                                ("2018", "13", "1"), (None, "1", "1"), ("2018", "1", "x"), ("2018", "1", "007")],
                               "y string, m string, d string")
    got = [r[0] for r in df.select(dates.date_of_parts("y", "m", "d")).collect()]
    assert got == [None, dt.date(2018, 2, 28), None, dt.date(2020, 2, 29), None, None, None, dt.date(2018, 1, 7)]


def test_money_sums_keep_large_values(spark):
    rows = [("a", 2e17), ("a", 1e18), ("a", 0.1), ("a", None), ("b", None), ("c", 1e9), ("c", 0.005), ("d", -2e17), ("d", 0.25)]
    frame = spark.createDataFrame(rows, "k string, v double")
    found = {r.k: r.s for r in frame.groupBy("k").agg(money.money_sum("v").alias("s")).collect()}
    assert found == {"a": 1.2e18, "b": None, "c": 1000000000.01, "d": -2e17 + 0.25}
