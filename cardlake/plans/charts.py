"""The data of all report charts, each value with the label printed beside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.plans import loans, reports
from cardlake.plans.loading import Warehouse, warehouse_snapshot


def _percent(value: str) -> Column:
    return F.concat(F.format_number(value, 1), F.lit("%"))


def _plain(value: str) -> Column:
    return F.col(value).cast("string")


def _points(chart: str, report: DataFrame, label: str, value: str, value_label: Column) -> DataFrame:
    """The rows of ``report``, numbered in its order."""
    order = Window.orderBy("_place")
    return (report.select(F.col(label).alias("LABEL"), F.col(value).cast("double").alias("VALUE"), value_label.alias("VALUE_LABEL"),
                          F.monotonically_increasing_id().alias("_place"))
            .select(F.lit(chart).alias("CHART"), F.row_number().over(order).alias("POSITION"), "LABEL", "VALUE", "VALUE_LABEL"))


def chart_data(w: Warehouse, applications: DataFrame) -> DataFrame:
    """(CHART, POSITION, LABEL, VALUE, VALUE_LABEL) of the seven charts.

    Labels round to the nearest, ties to even: percentages to one decimal, money to whole dollars.
    """
    shares = F.concat(_percent("PERCENTAGE"), F.lit("\n("), F.format_number("TRANSACTION_COUNT", 0), F.lit(")"))
    charts = [
        ("transaction_type_share", reports.transaction_type_share(w), "TRANSACTION_TYPE", "PERCENTAGE", shares),
        ("top_states", reports.top_states(w), "CUST_STATE", "CUSTOMER_COUNT", _plain("CUSTOMER_COUNT")),
        ("top_customers", reports.top_customers(w), "FULL_NAME", "TOTAL", money.dollars("TOTAL")),
        ("self_employed_approval", loans.self_employed_approval(applications), "Status", "Percentage", _percent("Percentage")),
        ("married_male_rejection", loans.married_male_rejection(applications), "Status", "Percentage", _percent("Percentage")),
        ("top_months", reports.top_months(w), "Month", "Transaction_Count", _plain("Transaction_Count")),
        ("top_healthcare_branches", reports.top_branches_for_type(w), "BRANCH_IDENTIFIER", "TOTAL_VALUE", money.dollars("TOTAL_VALUE")),
    ]
    first, *rest = (_points(*chart) for chart in charts)
    for points in rest:
        first = first.unionByName(points)
    return first


def chart_data_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return chart_data(warehouse_snapshot(spark, feed_dir), loans.loans_snapshot(spark, feed_dir))


# Expected-result SQL (DuckDB) over the raw feed tables.

_DOLLARS_SQL = "'$' || format('{{:,}}', CAST(round_even({v}, 0) AS BIGINT))"
_PERCENT_SQL = "printf('%.1f', {v}) || '%'"


def _points_sql(chart: str, report: str, label: str, value: str, value_label: str) -> str:
    return (f"SELECT '{chart}' AS CHART, CAST(row_number() OVER () AS INTEGER) AS POSITION, {label} AS LABEL, "
            f"CAST({value} AS DOUBLE) AS VALUE, {value_label} AS VALUE_LABEL FROM ({report})")


CHART_DATA_SQL = "\nUNION ALL\n".join([
    _points_sql("transaction_type_share", reports.TRANSACTION_TYPE_SHARE_SQL, "TRANSACTION_TYPE", "PERCENTAGE",
                _PERCENT_SQL.format(v="PERCENTAGE") + " || chr(10) || '(' || format('{:,}', TRANSACTION_COUNT) || ')'"),
    _points_sql("top_states", reports.TOP_STATES_SQL, "CUST_STATE", "CUSTOMER_COUNT", "CAST(CUSTOMER_COUNT AS VARCHAR)"),
    _points_sql("top_customers", reports.TOP_CUSTOMERS_SQL, "FULL_NAME", "TOTAL", _DOLLARS_SQL.format(v="TOTAL")),
    _points_sql("self_employed_approval", loans.SELF_EMPLOYED_APPROVAL_SQL, "Status", "Percentage", _PERCENT_SQL.format(v="Percentage")),
    _points_sql("married_male_rejection", loans.MARRIED_MALE_REJECTION_SQL, "Status", "Percentage", _PERCENT_SQL.format(v="Percentage")),
    _points_sql("top_months", reports.TOP_MONTHS_SQL, "Month", "Transaction_Count", "CAST(Transaction_Count AS VARCHAR)"),
    _points_sql("top_healthcare_branches", reports.TOP_HEALTHCARE_BRANCHES_SQL, "BRANCH_IDENTIFIER", "TOTAL_VALUE",
                _DOLLARS_SQL.format(v="TOTAL_VALUE")),
])
