import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    toxic = spark.read.parquet(os.path.join(small_dir, "labels.parquet")).filter("toxic = 0")
    for stage in (pipeline.without_toxic, pipeline.with_known_language):
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns
        assert docs.join(toxic, "doc_id", "left_semi").join(left, "doc_id", "left_anti").count() <= 1
    out = pipeline.run(spark, small_dir).join(docs.select("doc_id", F.col("text").alias("given")), "doc_id").collect()
    assert len(out) > 100 and all(r.text == r.given and r.n_tokens == len(r.ids) for r in out)


def test_stages_on_odd_and_empty_tables(spark, small_dir):
    rows = [(1, "a b c d e f", "en", "s", 11), (1, "a b c d e f", "en", "s", 11), (2, "A b c d e f", None, None, None),
            (None, "g h", "en", "s", 3), (None, None, None, None, None), (3, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(r.doc_id for r in pipeline.without_near_copies(spark, docs, small_dir).collect()) == {1: 1, None: 2, 3: 1}
    for _, stage in pipeline.STAGES:
        stage(spark, docs, small_dir).collect()
        assert stage(spark, docs.limit(0), small_dir).collect() == []


def test_stages_keep_all_columns_and_texts_that_share_an_id(spark, small_dir):
    names = ["_id", "_times", "_copy", "_repeated", "_key", "_language", "_toxicity", "others", "a.b"]
    text = "the house stands near the old river and nobody knows who built it or when"
    rows = [(5, f"{text} {i}", "en", "s", i) for i in (1, 1, 2)] + [(5, "der Hund und die Katze schlafen heute in dem neuen Haus", "de", "s", 3), (4, f"{text} 1", "en", "s", 4)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.concat(F.lit(c), "n_chars") for c in names})
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns
        assert all(r[c] == f"{c}{r.n_chars}" for r in left.collect() for c in names)
    left = pipeline.without_near_copies(spark, docs, small_dir).collect()
    assert len(left) == 2 and {r.lang for r in left} == {"en", "de"}
