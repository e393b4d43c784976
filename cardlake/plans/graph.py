"""Groups of customers linked by shared cards, phones or e-mail addresses.

Customers and the values they hold form a bipartite graph (customer - value),
so a value shared by many customers adds one edge per holder instead of one per
pair of holders. Each value links its holders to the smallest SSN among them, and the
connected components of these links are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.components import connected_components
from cardlake.plans.loading import ACCEPTED_WAREHOUSE_SQL, Warehouse, warehouse_snapshot


def link_values(w: Warehouse) -> DataFrame:
    """(SSN, KIND, VALUE) for every linking value a customer holds, only values held by two or more."""
    c = w.customers
    held = (c.filter(F.col("CREDIT_CARD_NO").isNotNull())
            .select("SSN", F.lit("card").alias("KIND"), F.col("CREDIT_CARD_NO").alias("VALUE"))
            .unionByName(c.filter(F.col("CUST_PHONE").isNotNull())
                         .select("SSN", F.lit("phone").alias("KIND"), F.col("CUST_PHONE").alias("VALUE")))
            .unionByName(c.filter(F.col("CUST_EMAIL").isNotNull())
                         .select("SSN", F.lit("email").alias("KIND"), F.lower("CUST_EMAIL").alias("VALUE")))
            .unionByName(w.transactions.filter(F.col("CUST_SSN").isNotNull() & F.col("CUST_CC_NO").isNotNull())
                         .select(F.col("CUST_SSN").alias("SSN"), F.lit("used_card").alias("KIND"),
                                 F.col("CUST_CC_NO").alias("VALUE")))
            .distinct())
    shared = held.groupBy("KIND", "VALUE").agg(F.count(F.lit(1)).alias("_holders")).filter("_holders >= 2")
    return held.join(shared.select("KIND", "VALUE"), ["KIND", "VALUE"], "left_semi")


def connected_labels(held: DataFrame) -> DataFrame:
    """(SSN, LABEL): the smallest numeric SSN reachable from each customer in (SSN, KIND, VALUE)."""
    numbered = held.withColumn("_ssn", F.col("SSN").cast("long"))
    smallest = numbered.groupBy("KIND", "VALUE").agg(F.min("_ssn").alias("_smallest"))
    links = numbered.join(smallest, ["KIND", "VALUE"]).select("_ssn", "_smallest")
    labels = connected_components(links, "_ssn", "_smallest")
    return (numbered.select("SSN", "_ssn").distinct().join(labels, F.col("_ssn") == F.col("node"))
            .select("SSN", F.col("component").alias("LABEL")))


def linked_customer_groups(w: Warehouse) -> DataFrame:
    """Customers in link groups of two or more: SSN, GROUP_ID (smallest SSN), GROUP_SIZE."""
    labels = connected_labels(link_values(w))
    sizes = labels.groupBy("LABEL").agg(F.count(F.lit(1)).alias("GROUP_SIZE")).filter("GROUP_SIZE >= 2")
    return labels.join(sizes, "LABEL").select("SSN", F.col("LABEL").cast("string").alias("GROUP_ID"), "GROUP_SIZE")


def linked_customer_groups_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return linked_customer_groups(warehouse_snapshot(spark, feed_dir))


# Expected-result SQL (DuckDB): reachability over customer pairs sharing a value, by a recursive query.
LINKED_CUSTOMER_GROUPS_SQL = ACCEPTED_WAREHOUSE_SQL.replace("WITH c_clean AS (", "WITH RECURSIVE c_clean AS (", 1) + """
, held AS (
  SELECT DISTINCT * FROM (
    SELECT SSN, 'card' AS k, CREDIT_CARD_NO AS v FROM customers WHERE CREDIT_CARD_NO IS NOT NULL
    UNION ALL SELECT SSN, 'phone', CUST_PHONE FROM customers WHERE CUST_PHONE IS NOT NULL
    UNION ALL SELECT SSN, 'email', lower(CUST_EMAIL) FROM customers WHERE CUST_EMAIL IS NOT NULL
    UNION ALL SELECT CUST_SSN, 'used_card', CUST_CC_NO FROM transactions
              WHERE CUST_SSN IS NOT NULL AND CUST_CC_NO IS NOT NULL)),
edges AS (SELECT DISTINCT a.SSN AS a, b.SSN AS b FROM held a JOIN held b ON a.k = b.k AND a.v = b.v),
reach(a, b) AS (SELECT a, b FROM edges UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
groups AS (SELECT a AS SSN, min(CAST(b AS BIGINT)) AS g, count(DISTINCT b) AS n FROM reach GROUP BY a)
SELECT SSN, CAST(g AS VARCHAR) AS GROUP_ID, n AS GROUP_SIZE FROM groups WHERE n >= 2
"""
