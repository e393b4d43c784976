"""What changed between successive responses of the loan service.

A full refresh keeps only the latest response of each URL. This keeps the history that it overwrites:
every application takes part in two comparisons, as the later side of its own response and as the
earlier side of the next one, so one grouping by comparison and application pairs both versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.plans.loans import ELEMENT_FIELDS, as_array, parse_loan_payload
from cardlake.sources.feeds import Feeds

KEY, *COMPARED = ELEMENT_FIELDS


def loan_feed_changes(responses: DataFrame) -> DataFrame:
    """(fetch_id, APPLICATION_ID, CHANGE, FIELD, OLD_VALUE, NEW_VALUE) between each URL's successive usable responses.

    Usable are responses of status 200 whose body is a JSON array; others change nothing, and a URL's first usable
    one gives no rows. CHANGE is 'added' or 'removed' (no FIELD) or 'changed', once for each field that differs.
    An application that a response holds with different values gives no rows in that response's comparisons;
    elements that do not parse or have no id are left out.
    """
    usable = responses.filter((F.col("status") == 200) & as_array(F.col("body")).isNotNull())
    in_order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    turns = usable.select("fetch_id", F.row_number().over(in_order).alias("turn"), F.lead("fetch_id").over(in_order).alias("next"))
    elements = parse_loan_payload(usable).filter(F.col("CORRUPT_RECORD").isNull() & F.col(KEY).isNotNull())
    values = F.struct(*[F.col(f).cast("string").alias(f) for f in COMPARED])
    versions = elements.groupBy("fetch_id", F.col(KEY).alias("APPLICATION_ID")).agg(
        F.min(values).alias("values"), F.max(values).alias("_other")).withColumn("unclear", F.col("values") != F.col("_other"))
    sides = F.array_compact(F.array(
        F.when(F.col("turn") > 1, F.struct(F.col("fetch_id").alias("at"), F.lit(True).alias("later"))),
        F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("at"), F.lit(False).alias("later")))))
    compared = (versions.join(turns, "fetch_id").select("APPLICATION_ID", "values", "unclear", F.inline(sides))
                .groupBy(F.col("at").alias("fetch_id"), "APPLICATION_ID").agg(
                    F.max(F.when(~F.col("later"), F.col("values"))).alias("old"),
                    F.max(F.when(F.col("later"), F.col("values"))).alias("new"), F.bool_or("unclear").alias("unclear")))

    def change(kind: str, field: str | None = None):
        old, new = (F.col(f"{side}.{field}") if field else F.lit(None).cast("string") for side in ("old", "new"))
        return F.struct(F.lit(kind).alias("CHANGE"), F.lit(field).cast("string").alias("FIELD"), old.alias("OLD_VALUE"), new.alias("NEW_VALUE"))

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changes = F.array_compact(F.array(
        F.when(F.col("old").isNull(), change("added")), F.when(F.col("new").isNull(), change("removed")),
        *[F.when(both & ~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), change("changed", f)) for f in COMPARED]))
    return compared.filter(~F.col("unclear")).select("fetch_id", "APPLICATION_ID", F.inline(changes))


def loan_feed_changes_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loan_feed_changes(Feeds(spark, feed_dir).loan_feed)


# Expected-result SQL (DuckDB) over ``loan_feed``.
_FIELDS_SQL = ", ".join(f"{{'f': '{f}', 'v': e->>'{f}'}}" for f in COMPARED)
LOAN_FEED_CHANGES_SQL = f"""
WITH usable AS (SELECT fetch_id, url, body, row_number() OVER w AS turn, lag(fetch_id) OVER w AS before FROM loan_feed
                WHERE status = 200 AND json_valid(body) AND json_type(CAST(CASE WHEN json_valid(body) THEN body END AS JSON)) = 'ARRAY'
                WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id)),
elements AS (SELECT fetch_id, unnest(json_extract(CAST(body AS JSON), '$[*]')) AS e FROM usable),
versions AS (SELECT fetch_id, e->>'{KEY}' AS id, min([{_FIELDS_SQL}]) AS l, count(DISTINCT [{_FIELDS_SQL}]) AS n FROM elements
             WHERE json_type(e) = 'OBJECT' AND e->>'{KEY}' IS NOT NULL
               AND coalesce(json_type(e, '$.Credit_History') IN ('NULL', 'UBIGINT', 'BIGINT'), true) GROUP BY 1, 2),
old AS (SELECT u.fetch_id, v.id, v.l, v.n FROM usable u JOIN versions v ON v.fetch_id = u.before),
new AS (SELECT u.fetch_id, v.id, v.l, v.n FROM usable u JOIN versions v ON v.fetch_id = u.fetch_id WHERE u.turn > 1),
both_sides AS (SELECT coalesce(o.fetch_id, n.fetch_id) AS fetch_id, coalesce(o.id, n.id) AS id, o.l AS ol, n.l AS nl
               FROM old o FULL JOIN new n ON n.fetch_id = o.fetch_id AND n.id = o.id WHERE coalesce(o.n, 1) = 1 AND coalesce(n.n, 1) = 1)
SELECT fetch_id, id AS APPLICATION_ID, CASE WHEN ol IS NULL THEN 'added' ELSE 'removed' END AS CHANGE,
       NULL AS FIELD, NULL AS OLD_VALUE, NULL AS NEW_VALUE FROM both_sides WHERE ol IS NULL OR nl IS NULL
UNION ALL
SELECT fetch_id, id, 'changed', o.f, o.v, n.v FROM (SELECT fetch_id, id, unnest(ol) AS o, unnest(nl) AS n FROM both_sides
                                                   WHERE ol IS NOT NULL AND nl IS NOT NULL) WHERE o.v IS DISTINCT FROM n.v
"""
