"""Nearest neighbours by collision counting over single projections.

Each tile of vectors keeps, for every random direction, its projections in a
sorted array. A query opens a window around its own projection in each array and
counts how many windows a vector falls into. Windows widen step by step (virtual
rehashing: wider buckets without another table), and only what they newly cover is
counted. Vectors that share enough windows are compared exactly. A query stops in
a tile once it has its neighbours within the distance the windows stand for.

Queries meet every tile in blocks, and each pair of blocks gives its nearest few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.vectors import is_valid, matrix, tiles, units
from cardlake.session import saved

DIRECTIONS = 40
#: Windows that a vector must share with the query to be compared. One at the distance the windows stand for
#: shares two thirds of them on average.
SHARED = 19
TILE, QUERY_TILE = 8192, 512
FIRST, WIDER = 0.3, 1.15


class SortedProjections:
    """The index of one tile: unit vectors and their sorted projections on each direction."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = units(vectors)
        size = self.vectors.shape[1]
        self.directions = np.random.default_rng(size).standard_normal((size, DIRECTIONS))
        projections = self.vectors @ self.directions
        self.order = np.ascontiguousarray(projections.argsort(axis=0).T.astype(np.int32))
        self.sorted = np.take_along_axis(projections.T, self.order, axis=1)

    def nearest(self, queries: np.ndarray, k: int, ids: np.ndarray, skip: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each unit query, the indices and cosines of its ``k`` nearest found; ``skip`` is the index left out, or -1."""
        at = queries @ self.directions
        n = len(self.vectors)
        radii = FIRST * WIDER ** np.arange(40)
        # Window edges by direction, query and radius.
        low, high = (np.stack([np.searchsorted(own, at[:, d, None] + sign * radii, side)
                               for d, own in enumerate(self.sorted)])
                     for sign, side in ((-1, "left"), (1, "right")))
        for q, query in enumerate(queries):
            shared = np.zeros(n, np.int32)
            checked = np.zeros(n, bool)
            if skip[q] >= 0:
                checked[skip[q]] = True
            found, cosines = np.empty(0, np.intp), np.empty(0)
            a = b = low[:, q, 0]
            for r, radius in enumerate(radii):
                new = [part for d in range(DIRECTIONS)
                       for part in (self.order[d, low[d, q, r]:a[d]], self.order[d, b[d]:high[d, q, r]])]
                a, b = low[:, q, r], high[:, q, r]
                shared += np.bincount(np.concatenate(new), minlength=n).astype(np.int32)
                fresh = np.flatnonzero((shared >= SHARED) & ~checked)
                if len(fresh):
                    checked[fresh] = True
                    found = np.concatenate([found, fresh])
                    cosines = np.concatenate([cosines, (self.vectors[fresh] * query).sum(axis=1)])
                    best = np.lexsort((ids[found], -cosines))[:k]
                    found, cosines = found[best], cosines[best]
                if len(found) == k and 2 - 2 * cosines[-1] <= radius * radius or checked.all():
                    break
            yield found, cosines


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of every row that ``is_query`` selects, by cosine.

    All other rows are candidates, whether queries or not; with fewer than ``k``, all are
    returned. Ties go to the smaller id. Vectors that are null, empty, zero or hold null or
    non-finite components take no part; vectors of unequal length do not meet. A
    repeated row is a candidate for its copy, and each copy of a query has its own ranks.
    """
    valid = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("asks")).filter(is_valid("vector"))
    valid = saved(valid.select(F.monotonically_increasing_id().alias("key"), "id", "vector", "asks",
                               F.size("vector").alias("dims")), "search-vectors")
    data = saved(tiles(valid, ["dims"], ["key", "id", "vector"], TILE), "search-tiles")
    asked = tiles(valid.filter("asks"), ["dims"], ["key", "id", "vector"], QUERY_TILE, "query_tile")
    spans = data.groupBy("dims").agg((F.max("tile") + 1).alias("_tiles"))
    asked = (asked.join(spans, "dims").withColumn("tile", F.explode(F.expr("sequence(0L, _tiles - 1)")))
             .select("dims", "tile", F.col("rows").alias("queries")))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = index = None
        for batch in batches:
            for i in range(batch.num_rows):
                own, queries = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "queries"))
                keys, name = own.field("key").to_numpy(), (batch.column("dims")[i].as_py(), batch.column("tile")[i].as_py())
                if name != last:
                    last, index = name, SortedProjections(matrix(own.field("vector")))
                asks = queries.field("key").to_numpy()
                by_key = np.argsort(keys)
                at = by_key[np.minimum(np.searchsorted(keys, asks, sorter=by_key), len(keys) - 1)]
                ids = own.field("id")
                places = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"))
                found = list(index.nearest(units(matrix(queries.field("vector"))), k, places,
                                           np.where(keys[at] == asks, at, -1)))
                sizes = [len(x) for x, _ in found]
                repeat = pa.array(np.repeat(np.arange(len(asks)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [queries.field("key").take(repeat), queries.field("id").take(repeat),
                     ids.take(pa.array(np.concatenate([x for x, _ in found]))),
                     pa.array(np.concatenate([x for _, x in found]))], ["key", "query_id", "id", "score"])

    kind = valid.schema["id"].dataType.simpleString()
    found = data.join(asked, ["dims", "tile"]).mapInArrow(search, f"key long, query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    return nearest_vectors(rows, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
