import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake.llm import vector_duplicates
from cardlake.llm.vector_duplicates import near_duplicate_vectors
from cardlake.llm.vector_search import nearest_vectors, nearest_vectors_job
from cardlake.operators.components import connected_components
from cardlake.session import saved

SCHEMA = "vec_id long, embedding array<float>"
INF, NAN = float("inf"), float("nan")
ODD = [(9001, None), (9002, [0.0] * 6), (9003, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (9004, [INF] * 6), (9005, [NAN] * 6),
       (9006, []), (9007, [1.0, 2.0])]


def unit(v):
    v = np.array(v, np.float32).astype(float)
    return v / np.linalg.norm(v)


def clustered(n, dims, spread, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 8, dims))
    return [(i, (centres[rng.integers(len(centres))] + spread * rng.standard_normal(dims)).tolist()) for i in range(n)]


def test_duplicates_match_all_pairs(spark):
    rows = clustered(500, 6, 0.3)
    rows += [(600 + i, rows[0][1]) for i in range(20)]
    vectors = np.array([unit(v) for _, v in rows])
    linked = vectors @ vectors.T >= 0.95
    label = np.array([i for i, _ in rows])
    while True:
        lower = np.where(linked, label, 10**6).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    want = {(i, int(linked[k].sum()) - 1, int(label[k]), bool(label[k] == i)) for k, (i, _) in enumerate(rows)}
    want |= {(i, 0, i, True) for i, _ in ODD}
    frame = spark.createDataFrame(rows + ODD, SCHEMA).withColumns({"key": F.lit("x"), "dims": F.lit(None)})
    assert set(map(tuple, near_duplicate_vectors(frame).collect())) == want
    assert near_duplicate_vectors(frame.limit(0)).collect() == []


def test_pairs_of_a_crowded_cell_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "TILE", 20)
    # All vectors lie close to one axis, so they share few cells.
    rng = np.random.default_rng(4)
    rows = [(i, [1.0, *(0.12 * rng.standard_normal(5)).tolist()]) for i in range(400)]
    vectors = np.array([unit(v) for _, v in rows])
    want = {i: int(n) - 1 for i, n in enumerate((vectors @ vectors.T >= 0.95).sum(axis=1))}
    parts = []
    monkeypatch.setattr(vector_duplicates, "saved", lambda df, job: saved(
        df.withColumn("_task", F.spark_partition_id()) if job == "vector-links" else df, job))
    monkeypatch.setattr(vector_duplicates, "connected_components", lambda links, *ends: (
        parts.append(links.select("_task").distinct().count()), connected_components(links, *ends))[1])
    assert {r.id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == want
    assert parts[0] >= 6


def test_search_ranks_ties_by_id_and_skips_odd_vectors(spark):
    rows = [(50, [1.0, 0.0]), (7, [2.0, 0.0]), (3, [1.0, 0.0]), (9, [0.0, 1.0]), (100, None), (150, [0.0, 0.0]), (1, [1.0])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("tile", F.lit(1))
    found = [tuple(r) for r in nearest_vectors(frame, F.col("vec_id") % 50 == 0).orderBy("rank").collect()]
    assert found == [(50, 1, 3, 1.0), (50, 2, 7, 1.0), (50, 3, 9, 0.0)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_search_finds_nine_of_ten_true_neighbours(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pq.read_table(f"{path}/embeddings.parquet").to_pydict()
    ids = np.array(table["vec_id"])
    vectors = np.array([unit(v) for v in table["embedding"]])
    found = {}
    for r in nearest_vectors_job(spark, path).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
        assert abs(r.score - vectors[ids == r.query_id][0] @ vectors[ids == r.vec_id][0]) < 1e-12
    hits = 0
    for q in ids[ids % 50 == 0]:
        cosines = vectors @ vectors[ids == q][0]
        cosines[ids == q] = -2
        hits += len(set(ids[np.argsort(-cosines)[:5]]) & {v for _, v in found[q]})
        assert [r for r, _ in sorted(found[q])] == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * len(found)
