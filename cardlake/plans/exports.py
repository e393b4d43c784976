"""Transactions for analysts who may not see who the customers are."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import relational as rel
from cardlake.plans.loading import Warehouse, warehouse_snapshot

#: Session setting that holds the secret of the registered export. Spark hides settings of such names in its logs.
SECRET_SETTING = "spark.cardlake.export.secret"

_BLOCK = 64


def keyed_token(value: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, as hexadecimal digits; null stays null.

    The plan holds values derived from the secret, so keep plans and event logs of an export as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(value) if isinstance(value, str) else value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def deidentified_transactions(w: Warehouse, secret: str) -> DataFrame:
    """Every transaction with tokens in place of the customer's SSN and the card number.

    Equal values have equal tokens, under the same secret also in later exports. Without
    the secret a token cannot be traced back, not even by trying all numbers.
    """
    if not secret:
        raise ValueError("a secret is required: without one, tokens could be traced back by trying all numbers")
    states = w.customers.select(F.col("SSN").alias("CUST_SSN"), "CUST_STATE")
    located = rel.join_small(w.transactions, states, "CUST_SSN", "left")
    return located.select("TRANSACTION_ID", "TIME_ID", keyed_token("CUST_SSN", secret).alias("CUSTOMER_TOKEN"),
                          keyed_token("CUST_CC_NO", secret).alias("CARD_TOKEN"), "CUST_STATE", "BRANCH_CODE",
                          "TRANSACTION_TYPE", "TRANSACTION_VALUE")


def deidentified_transactions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The export under the secret of SECRET_SETTING, or under a new random one that nobody keeps."""
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return deidentified_transactions(warehouse_snapshot(spark, feed_dir), secret)
