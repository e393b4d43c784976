"""The export without identities: tokens match Python's HMAC and keep customers and cards linkable."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cardlake.plans import exports
from cardlake.plans.loading import warehouse_snapshot


def token(secret, value):
    return None if value is None else hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()


# The secrets and values are made up for the test.
@pytest.mark.parametrize("secret", ["short", "é" * 70])
def test_tokens_are_hmacs(spark, secret):
    values = ["123456789", "", "0123", "日本", None]
    found = spark.createDataFrame([(v,) for v in values], "v string").select("v", exports.keyed_token("v", secret))
    assert {tuple(r) for r in found.collect()} == {(v, token(secret, v)) for v in values}


def test_export_has_every_transaction_once_with_tokens_for_identities(spark):
    from tests.compare import data_dir

    w = warehouse_snapshot(spark, data_dir("odd"))
    out = exports.deidentified_transactions(w, "made up").collect()
    states = {r.SSN: r.CUST_STATE for r in w.customers.collect()}
    want = {(t.TRANSACTION_ID, t.TIME_ID, token("made up", t.CUST_SSN), token("made up", t.CUST_CC_NO),
             states.get(t.CUST_SSN), t.BRANCH_CODE, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE)
            for t in w.transactions.filter(F.col("TRANSACTION_VALUE").isNotNull()).collect()}
    assert {tuple(r) for r in out if r.TRANSACTION_VALUE is not None} == want
    assert len(out) == w.transactions.count()
    with pytest.raises(ValueError):
        exports.deidentified_transactions(w, "")
