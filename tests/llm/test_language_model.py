import os
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import language_model as lm

SCHEMA = "doc_id long, text string, learns boolean"


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def check_counts(rows, found):
    counts = Counter(w for _, t, learns in rows if learns for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    want = Counter()
    for i, t, learns in rows:
        own = tokens(t)
        base = sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        want[i, bool(learns), len(own), sum(counts[w] > 0 for w in own), n, round(base, 5)] += 1
    assert Counter((r.id, r.learns, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found) == want


def test_counts_and_odd_texts(spark):
    rows = [(1, "The cat  the\tCAT", True), (2, "cat dog", False), (3, None, True), (4, "", None), (5, "é É the", True),
            (5, "é É the", True), (None, "x", False), (6, "word " * 50_000, True)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "block", "words")})
    found = lm.language_model_scores(docs).collect()
    check_counts(rows, found)
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)
    assert lm.language_model_scores(docs.limit(0)).collect() == []
    unlearnt = lm.language_model_scores(docs.withColumn("learns", F.lit(False))).collect()
    assert len(unlearnt) == len(rows) and {r.n_known for r in unlearnt} == {0}


def test_better_than_single_words_on_held_out_documents(spark, mid_dir):
    found = lm.document_scores_job(spark, mid_dir).collect()
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).collect()
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 5 != 1) for r in docs]
    check_counts(rows, [r for r in lm.language_model_scores(spark.createDataFrame(rows, SCHEMA)).collect()])
    own = [r for r in found if r.held_out]
    assert sum(r.score for r in own) > 0.97 * sum(r.base_score for r in own)
    assert np.mean([r.score > r.base_score for r in own]) > 0.9


def test_probabilities_of_all_words_add_up():
    rng = np.random.default_rng(0)
    flat = rng.normal(0, 1, sum(a * b for a, b in lm._SHAPES.values())).astype(np.float32)
    model = lm.MaximumEntropy(flat)
    every = np.arange(lm.HEAD + lm.ENDINGS, dtype=np.int32)
    context = [np.full(len(every), x, np.int32) for x in (3, 540, lm.UNITS - 1, 77)]
    assert isclose(np.exp(model.log_shares(every, context)).sum(), 1, rel_tol=1e-4)
