import os

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import toxicity
from cardlake.llm.language_id import document_languages_job, fit_language_network, with_language
from cardlake.llm.toxicity import BoostedTrees, document_toxicity_job, fit_toxicity, labelled_sample, with_toxicity

# Made up for the test: texts without letters, with rare scripts, and very long ones.
ODD = [(1, None), (2, ""), (3, " \n12 ?!"), (4, "é"), (5, "x" * 300_000), (6, "the and of to " * 20_000), (6, "a"), (None, "b")]
SCHEMA = "doc_id long, text string"


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    found = document_languages_job(spark, mid_dir).join(docs, "doc_id").filter("held_out").collect()
    assert len(found) > 200 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95


def test_odd_texts_and_missing_models(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumns({"score": F.lit("x"), "label": F.lit("x"), "lang": F.lit(None)})
    learned = fit_language_network(spark.createDataFrame([(i, "abc " * i, "aa") for i in range(9)], SCHEMA + ", lang string"))
    for network in (learned, fit_language_network(docs)):
        found = {(r.doc_id, r.text): r for r in with_language(docs, network).collect()}
        assert [found[k].lang_pred for k in ODD[:3]] == ["und"] * 3 and len(found) == len(ODD)
        assert {found[k].lang_pred for k in ODD[3:]} == {"aa" if network else "und"}
    assert fit_toxicity(docs.withColumn("toxic", F.lit(None).cast("int"))) is None
    assert {r.score for r in with_toxicity(docs, None).collect()} == {0.0}
    one = fit_toxicity(docs.withColumn("toxic", F.lit(0)))
    assert all(0 <= r.score < 0.5 for r in with_toxicity(docs, one).collect())
    assert with_toxicity(docs.limit(0), one).collect() == []


def test_toxicity_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    found = document_toxicity_job(spark, mid_dir).join(labels, "doc_id").filter("held_out").collect()
    wrong = [r for r in found if r.predicted != r.toxic]
    assert len(found) > 90 and len(wrong) <= 0.05 * len(found)
    assert sum(r.toxic == 0 for r in wrong) <= 1


def test_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 4))
    label = ((rows[:, 0] > 0.6) & (rows[:, 2] < 0.5)).astype(int)
    trees = BoostedTrees()
    trees.fit(rows[:2500], label[:2500])
    trees.calibrate(rows[2500:3000], label[2500:3000])
    assert ((trees.score(rows[3000:]) > 0.5) == label[3000:]).mean() > 0.97
    assert (np.diff(trees.rates) > 0).all()


def test_labels_are_drawn_before_texts_are_read(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('text ', id) as text", "id as toxic_")
    labels = spark.range(1000, 4000).selectExpr("id as doc_id", "if(id % 7 = 0, null, cast(id % 2 as int)) as toxic", "'x' as text")
    assert labelled_sample(docs, labels).count() == 2000 - len([i for i in range(1000, 3000) if i % 7 == 0])
    monkeypatch.setattr(toxicity, "SAMPLE", 300)
    drawn = labelled_sample(docs, labels).collect()
    assert 120 < len(drawn) < 290 and all(r.toxic == r.doc_id % 2 and r.text == f"text {r.doc_id}" for r in drawn)
    assert labelled_sample(docs, labels.limit(0)).count() == 0
