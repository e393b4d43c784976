"""Declared schemas of the raw feeds and the stored warehouse tables.

Raw feeds are read with every field nullable; unparseable records keep their text
in ``_corrupt_record``. Stored string columns carry a declared width (the
warehouse's VARCHAR(n)); widths are checked by the load, since a Spark cast to
``varchar(n)`` does not reject longer values.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

RAW_CUSTOMER = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.StringType()),
    T.StructField("CUST_PHONE", T.StringType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
    T.StructField(CORRUPT, T.StringType()),
])

RAW_BRANCH = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.StringType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
    T.StructField(CORRUPT, T.StringType()),
])

RAW_TRANSACTION = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("DAY", T.StringType()),
    T.StructField("MONTH", T.StringType()),
    T.StructField("YEAR", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
    T.StructField(CORRUPT, T.StringType()),
])

# One loan application as the loan service sends it (JSON keys, exact case).
LOAN_ELEMENT = T.StructType([
    T.StructField("Application_ID", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Married", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("Education", T.StringType()),
    T.StructField("Self_Employed", T.StringType()),
    T.StructField("Credit_History", T.IntegerType()),
    T.StructField("Property_Area", T.StringType()),
    T.StructField("Income", T.StringType()),
    T.StructField("Application_Status", T.StringType()),
])

CUSTOMER_COLUMNS = [
    "SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED",
]
BRANCH_COLUMNS = [
    "BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE", "BRANCH_ZIP",
    "BRANCH_PHONE", "LAST_UPDATED",
]
TRANSACTION_COLUMNS = [
    "TRANSACTION_ID", "TIME_ID", "CUST_CC_NO", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
    "TRANSACTION_VALUE",
]
LOAN_COLUMNS = [
    "APPLICATION_ID", "GENDER", "MARRIED", "DEPENDENTS", "EDUCATION", "SELF_EMPLOYED",
    "CREDIT_HISTORY", "PROPERTY_AREA", "INCOME", "APPLICATION_STATUS",
]

STORED_CUSTOMER = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "LAST_UPDATED" else T.StringType()) for c in CUSTOMER_COLUMNS]
)
STORED_BRANCH = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in BRANCH_COLUMNS[1:-1]],
    T.StructField("LAST_UPDATED", T.TimestampType()),
])
STORED_TRANSACTION = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("TIME_ID", T.StringType()),
    T.StructField("CUST_CC_NO", T.StringType()),
    T.StructField("CUST_SSN", T.StringType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
])
STORED_LOAN = T.StructType([
    *[T.StructField(c, T.StringType()) for c in LOAN_COLUMNS[:6]],
    T.StructField("CREDIT_HISTORY", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in LOAN_COLUMNS[7:]],
])

# Declared VARCHAR widths of the stored string columns.
CUSTOMER_WIDTHS = {
    "SSN": 11, "FIRST_NAME": 50, "MIDDLE_NAME": 50, "LAST_NAME": 50, "CREDIT_CARD_NO": 20,
    "FULL_STREET_ADDRESS": 120, "CUST_CITY": 50, "CUST_STATE": 50, "CUST_COUNTRY": 50,
    "CUST_ZIP": 10, "CUST_PHONE": 15, "CUST_EMAIL": 100,
}
BRANCH_WIDTHS = {
    "BRANCH_NAME": 100, "BRANCH_STREET": 100, "BRANCH_CITY": 50, "BRANCH_STATE": 50,
    "BRANCH_ZIP": 10, "BRANCH_PHONE": 15,
}
TRANSACTION_WIDTHS = {"TIME_ID": 8, "CUST_CC_NO": 20, "CUST_SSN": 11, "TRANSACTION_TYPE": 50}
LOAN_WIDTHS = {
    "APPLICATION_ID": 10, "GENDER": 10, "MARRIED": 4, "DEPENDENTS": 4, "EDUCATION": 20,
    "SELF_EMPLOYED": 4, "PROPERTY_AREA": 12, "INCOME": 10, "APPLICATION_STATUS": 2,
}

# Primary keys of the warehouse tables.
CUSTOMER_KEY = "SSN"
BRANCH_KEY = "BRANCH_CODE"
TRANSACTION_KEY = "TRANSACTION_ID"
LOAN_KEY = "APPLICATION_ID"


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL column list, for CREATE TABLE and JDBC column types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
