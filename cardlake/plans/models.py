"""Learned and statistical models over the warehouse: loan approval scoring,
customer spending segments, per-card anomaly scores and a monthly forecast.

Training and scoring run on Spark ML (distributed logistic regression and
k-means); features are built with native aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import money, text
from cardlake.operators import relational as rel
from cardlake.plans.loading import Warehouse, warehouse_snapshot
from cardlake.plans.loans import loans_snapshot
from cardlake.plans.lookups import with_billing_month
from cardlake.session import saved

LOAN_FEATURES = ["GENDER", "MARRIED", "DEPENDENTS", "EDUCATION", "SELF_EMPLOYED", "CREDIT_HISTORY",
                 "PROPERTY_AREA", "INCOME"]
MISSING = "(missing)"


def is_held_out(application_id: str = "APPLICATION_ID"):
    """Applications kept out of training: ids ending in digit 0 or 1."""
    return F.col(application_id).rlike(r"[01]\z")


def loan_approval_model(loans: DataFrame, seed: int = 7) -> tuple[DataFrame, object]:
    """Train on labelled applications outside the held-out set; score every application.

    Every feature is categorical (credit history as text), with a missing value
    as its own category. Returns (APPLICATION_ID, PROB_APPROVED, PREDICTED_STATUS)
    and the fitted pipeline.
    """
    prepared = loans.select("APPLICATION_ID", "APPLICATION_STATUS",
                            *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in LOAN_FEATURES])
    train = prepared.filter(F.col("APPLICATION_STATUS").isin("Y", "N") & ~is_held_out()) \
        .withColumn("label", (F.col("APPLICATION_STATUS") == "Y").cast("double"))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in LOAN_FEATURES]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in LOAN_FEATURES],
                                outputCols=[f"{c}_v" for c in LOAN_FEATURES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in LOAN_FEATURES], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(prepared)
    prob = vector_to_array("probability")[1]
    return (scored.select("APPLICATION_ID", prob.alias("PROB_APPROVED"),
                          F.when(prob >= 0.5, "Y").otherwise("N").alias("PREDICTED_STATUS")), model)


def spend_features(w: Warehouse) -> DataFrame:
    """(SSN, SPEND_BY_TYPE, TRANSACTION_COUNT, ACTIVE_MONTHS) of each customer with transactions.

    SPEND_BY_TYPE lists the type groups by name with the customer's total in each.
    The facts are read once; all else works on one row per customer and type.
    """
    tx = with_billing_month(w.transactions.filter(F.col("CUST_SSN").isNotNull()))
    typed = saved(tx.groupBy(F.col("CUST_SSN").alias("SSN"), "TRANSACTION_TYPE").agg(
        F.count(F.lit(1)).alias("_n"), money.money_sum_or_zero("TRANSACTION_VALUE").alias("_v"),
        F.collect_set(F.col("YEAR") * 100 + F.col("MONTH")).alias("_months")), "customer-types")
    grouped = rel.with_group_label(typed, "TRANSACTION_TYPE").groupBy("SSN", "_label").agg(
        F.sum("_n").alias("_n"), F.sum("_v").alias("_v"), F.flatten(F.collect_list("_months")).alias("_months"))
    total = F.struct(F.col("_label").alias("TRANSACTION_TYPE"), F.round("_v", 2).alias("TOTAL_VALUE"))
    return grouped.groupBy("SSN").agg(
        F.sort_array(F.collect_list(F.when(F.col("_label").isNotNull(), total))).alias("SPEND_BY_TYPE"),
        F.sum("_n").alias("TRANSACTION_COUNT"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_months")))).cast("long").alias("ACTIVE_MONTHS"))


def customer_spend_segments(w: Warehouse, k: int = 5, seed: int = 11) -> DataFrame:
    """k-means segments of customers over log-scaled, standardised spending features.

    Every type group has a place of its own in the feature vectors, by the order of the
    names. The vectors are sparse and are not centred, which would fill them; distances
    between customers are the same either way.
    """
    features = saved(spend_features(w), "spend-features")
    spent = features.select("SSN", F.inline("SPEND_BY_TYPE"))
    types = saved(spent.select("TRANSACTION_TYPE").distinct().withColumn(
        "_place", F.row_number().over(Window.orderBy("TRANSACTION_TYPE")) - 1), "spend-types")
    n = types.count()
    places = rel.join_small(spent, types, "TRANSACTION_TYPE").groupBy("SSN").agg(
        F.sort_array(F.collect_list(F.struct("_place", "TOTAL_VALUE"))).alias("_places"))
    activity = F.array(*(F.struct(F.lit(n + i).alias("_place"), F.col(c).cast("double").alias("TOTAL_VALUE"))
                         for i, c in enumerate(("TRANSACTION_COUNT", "ACTIVE_MONTHS"))))
    filled = F.concat(F.coalesce("_places", F.array().cast(places.schema["_places"].dataType)), activity)
    sparse = F.udf(lambda at, values: Vectors.sparse(n + 2, at, values), VectorUDT())
    logged = features.join(places, "SSN", "left").withColumn("_raw", sparse(
        F.transform(filled, lambda x: x["_place"]),
        F.transform(filled, lambda x: F.log1p(F.greatest(x["TOTAL_VALUE"], F.lit(0.0))))))
    logged = saved(logged.drop("_places"), "spend-vectors")
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True).fit(logged).transform(logged)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="SEGMENT").fit(scaled)
    return model.transform(scaled).select("SSN", F.col("SEGMENT").cast("int").alias("SEGMENT"), *features.columns[1:])


def transaction_anomaly_scores(w: Warehouse, threshold: float = 6.0) -> DataFrame:
    """Robust z-score of each transaction's value against its card's median and quartiles.

    score = |value - median| / (interquartile range / 1.349), which is the number of
    standard deviations if a card's values are normal; the spread is one cent at the
    least, so constant cards do not divide by zero. Scores above ``threshold`` are
    flagged. The quartiles are approximate and merge from partial ones, and nothing is
    grouped by card after the join, so Spark may split the join of a very busy card.
    """
    tx = w.transactions.filter(F.col("CUST_CC_NO").isNotNull() & F.col("TRANSACTION_VALUE").isNotNull())
    quartiles = tx.groupBy("CUST_CC_NO").agg(F.percentile_approx("TRANSACTION_VALUE", [0.25, 0.5, 0.75], 1000).alias("_q"),
                                             F.count(F.lit(1)).alias("CARD_TRANSACTIONS"))
    cards = quartiles.select("CUST_CC_NO", F.col("_q")[1].alias("CARD_MEDIAN"), (F.col("_q")[2] - F.col("_q")[0]).alias("CARD_IQR"),
                             "CARD_TRANSACTIONS")
    scale = F.greatest(F.col("CARD_IQR") / 1.349, F.lit(0.01))
    score = F.abs(F.col("TRANSACTION_VALUE") - F.col("CARD_MEDIAN")) / scale
    return tx.join(cards, "CUST_CC_NO").select(
        "TRANSACTION_ID", "CUST_CC_NO", "TRANSACTION_VALUE", "CARD_MEDIAN", "CARD_IQR", "CARD_TRANSACTIONS",
        score.alias("ANOMALY_SCORE"), ((score > threshold) & (F.col("CARD_TRANSACTIONS") >= 5)).alias("IS_ANOMALY"))


def monthly_spend_forecast(w: Warehouse) -> DataFrame:
    """Count and value per type group of the month after the last one with data, from a least-squares trend.

    A type's series runs from its first month to the last month of any type; months without sales count as zero.
    """
    billed = with_billing_month(w.transactions).filter(F.col("YEAR").isNotNull())
    spelled = billed.groupBy("TRANSACTION_TYPE", (F.col("YEAR") * 12 + F.col("MONTH") - 1).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"), money.money_sum_or_zero("TRANSACTION_VALUE").alias("_v"))
    monthly = spelled.groupBy(text.fold("TRANSACTION_TYPE").alias("_folded"), "_t").agg(
        F.min("TRANSACTION_TYPE").alias("_spelling"), F.sum("_n").alias("_n"), F.sum("_v").alias("_v"))
    last = monthly.agg(F.max("_t").alias("_last"))
    place = F.col("_t") - F.min("_t").over(Window.partitionBy("_folded"))
    sums = monthly.withColumn("_x", place).groupBy("_folded").agg(
        F.min("_spelling").alias("TRANSACTION_TYPE"), F.min("_t").alias("_first"),
        *(F.sum(y).cast("double").alias(f"{y}_sum") for y in ("_n", "_v")),
        *(F.sum(F.col("_x") * F.col(y)).cast("double").alias(f"{y}_turn") for y in ("_n", "_v")))
    fit = sums.crossJoin(F.broadcast(last)).withColumn("BASED_ON_MONTHS", (F.col("_last") - F.col("_first") + 1).cast("long"))
    n = F.col("BASED_ON_MONTHS").cast("double")

    def following(y: str) -> Column:
        """The trend line over places 0 to n - 1, read at place n."""
        middle, spread = (n - 1) / 2, n * (n * n - 1) / 12
        slope = F.coalesce(F.try_divide(F.col(f"{y}_turn") - middle * F.col(f"{y}_sum"), spread), F.lit(0.0))
        return F.col(f"{y}_sum") / n + slope * (n - middle)

    nxt = F.col("_last") + 1
    return fit.select("TRANSACTION_TYPE", F.floor(nxt / 12).cast("int").alias("YEAR"),
                      (F.pmod(nxt, F.lit(12)) + 1).cast("int").alias("MONTH"), "BASED_ON_MONTHS",
                      F.greatest(following("_n"), F.lit(0.0)).alias("FORECAST_COUNT"),
                      F.round(following("_v"), 2).alias("FORECAST_VALUE"))


# ---------------------------------------------------------------------------
# Jobs over a feed folder


def loan_approval_model_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    scored, _ = loan_approval_model(loans_snapshot(spark, feed_dir))
    return scored


def customer_spend_segments_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return customer_spend_segments(warehouse_snapshot(spark, feed_dir))


def transaction_anomaly_scores_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transaction_anomaly_scores(warehouse_snapshot(spark, feed_dir))


def monthly_spend_forecast_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_spend_forecast(warehouse_snapshot(spark, feed_dir))
