"""Cleaning projections that turn raw feed records into the stored layouts.

Each is a single ``select`` of native expressions: no shuffle, one row out per
row in, nothing validated (validation is the load's job). ``extra`` names raw
columns to carry along, e.g. ``_corrupt_record`` for the load's checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import dates, text

# Default ZIP of a branch that has none (the online branch, among others).
DEFAULT_BRANCH_ZIP = "99999"


def clean_customers(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Stored customer layout: SSN as text, names in space title case, middle name
    lower-cased, street and apartment joined, phone as 'ddd-dddd' (cut, not checked)."""
    return raw.select(
        F.col("SSN").cast("string").alias("SSN"),
        text.space_title("FIRST_NAME").alias("FIRST_NAME"),
        F.lower("MIDDLE_NAME").alias("MIDDLE_NAME"),
        text.space_title("LAST_NAME").alias("LAST_NAME"),
        "CREDIT_CARD_NO",
        F.concat("STREET_NAME", F.lit(", "), "APT_NO").alias("FULL_STREET_ADDRESS"),
        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP",
        text.customer_phone("CUST_PHONE").alias("CUST_PHONE"),
        "CUST_EMAIL", "LAST_UPDATED",
        *extra,
    )


def clean_branches(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Stored branch layout: a missing ZIP becomes the default, the phone '(ddd)ddd-dddd'."""
    return raw.select(
        "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
        F.coalesce("BRANCH_ZIP", F.lit(DEFAULT_BRANCH_ZIP)).alias("BRANCH_ZIP"),
        text.branch_phone("BRANCH_PHONE").alias("BRANCH_PHONE"),
        "LAST_UPDATED",
        *extra,
    )


def clean_transactions(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Stored transaction layout: a yyyyMMdd text TIME_ID, the card column renamed,
    the customer SSN as text."""
    return raw.select(
        "TRANSACTION_ID",
        dates.time_id("YEAR", "MONTH", "DAY").alias("TIME_ID"),
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"),
        F.col("CUST_SSN").cast("string").alias("CUST_SSN"),
        "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
        *extra,
    )
