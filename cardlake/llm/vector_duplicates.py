"""Near-duplicate embeddings by PCA-ordered tiled comparison.

Vectors are rotated to their principal axes, which keeps every cosine and puts
most of a vector's length into its first coordinates. A grid over the first two
keeps apart what cannot reach the threshold; tiles of neighbouring cells are
compared. A comparison adds up the products of the leading coordinates and bounds
those of the rest by the norms of the suffixes; rows and columns of a tile that
cannot reach the threshold any more are dropped before the next coordinates.

Equal vectors are one node with a count, and a pair of tiles gives one row per
linked vector, not one per link, so large groups of copies stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.vectors import is_valid, matrix, tiles, units
from cardlake.operators.components import connected_components
from cardlake.session import rows_per_batch, saved

TILE = 2048
#: Tasks that the tiles of one cell are dealt to, at most, and pairs of tiles that a task holds at a time.
SPREAD, PAIRS_AT_ONCE = 16, 8
#: Vectors that the principal axes are taken from; the axes decide speed, not results.
AXES_SAMPLE = 20_000
#: Coordinates added at a time, and rows of a tile compared at a time.
STEPS, BLOCK = (16,), 512
SLACK = 1e-9


def principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Axes by vector length, in falling order of variance, from a seeded sample."""
    sample = nodes.select("vector", "dims").orderBy(F.xxhash64("key")).limit(AXES_SAMPLE).toArrow()
    axes = {}
    for dims in sample["dims"].unique().to_pylist():
        own = sample.filter(pa.compute.equal(sample["dims"], dims))["vector"].combine_chunks()
        found = units(matrix(own))
        axes[dims] = np.linalg.eigh(found.T @ found)[1][:, ::-1]
    return axes


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (into ``left``, into ``right``) of unit rows whose cosine is at least ``least``.

    Sums in single precision, with room for their error, leave few pairs to confirm in double precision.
    """
    turned = [(x @ axes).astype(np.float32) for x in (left, right)]
    dims = left.shape[1]
    reach = np.float32(least - SLACK - (dims + 8) * np.finfo(np.float32).eps)
    cuts = [0, *(c for c in np.cumsum(STEPS) if c < dims), dims]
    rest = [[np.sqrt(np.einsum("ij,ij->i", x[:, c:], x[:, c:])) for c in cuts[1:]] for x in turned]
    found = [], []
    for start in range(0, len(left), BLOCK):
        rows = np.arange(start, min(start + BLOCK, len(left)))
        columns = np.arange(len(right))
        total = np.zeros((len(rows), len(columns)), np.float32)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            total += turned[0][rows, a:b] @ turned[1][columns, a:b].T
            if b == dims:
                break
            alive = total + rest[0][k][rows][:, None] * rest[1][k][columns] >= reach
            keep = alive.any(axis=1), alive.any(axis=0)
            rows, columns = rows[keep[0]], columns[keep[1]]
            total = total[keep[0]][:, keep[1]]
            if not len(rows):
                break
        i, j = np.nonzero(total >= reach)
        i, j = rows[i], columns[j]
        for part in np.array_split(np.arange(len(i)), 1 + len(i) // 100_000):
            close = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= least
            found[0].append(i[part][close])
            found[1].append(j[part][close])
    return np.concatenate(found[0]), np.concatenate(found[1])


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that links connect each of ``n`` nodes with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        label = label[label]
        if (label == before).all():
            return label


def near_duplicate_vectors(rows: DataFrame, least: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``rows``.

    Rows are linked when their cosine in double precision is at least ``least``, which must
    be positive. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach and ``kept`` marks the row whose id that is. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of unequal length. A row
    without an id counts as a link, takes its component's id, and is never kept.
    """
    source = saved(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vectors")
    nodes = saved(source.filter(is_valid("vector")).groupBy("vector")
                  .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
                  .select(F.monotonically_increasing_id().alias("key"), "first", "copies", "vector",
                          F.size("vector").alias("dims")), "vector-nodes")
    linked = _linked(nodes, least)
    with rows_per_batch(rows.sparkSession, PAIRS_AT_ONCE):
        linked = saved(linked, "vector-links")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    labels = connected_components(linked, "key", "root")
    found = (nodes.join(links, "key", "left").join(labels.withColumnRenamed("node", "key"), "key", "left")
             .select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "key").alias("component")))
    names = found.groupBy("component").agg(F.min("first").alias("component_id"))
    found = found.join(names, "component").select(F.col("vector").alias("_vector"), "n_links", "component_id")
    joined = source.join(found, F.col("vector") == F.col("_vector"), "left")
    alone = F.col("_vector").isNull()
    return joined.select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(alone & F.col("id").isNotNull() | (F.col("id") == F.col("component_id")), F.lit(False)).alias("kept"))


def _linked(nodes: DataFrame, least: float) -> DataFrame:
    """(key, links, root): for each pair of tiles, its linked nodes, their links and a node connected to each."""
    axes = principal_axes(nodes)
    width = math.sqrt(2 - 2 * least) + SLACK

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((2, batch.num_rows), np.int32)
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                own = np.flatnonzero(dims == d)
                unit = units(matrix(batch.column("vector").take(pa.array(own))))
                lead = unit @ axes.get(d, np.eye(d))[:, :2]
                cells[: lead.shape[1], own] = np.floor(lead / width).T
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells)], [*batch.schema.names, "x", "y"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sides = [batch.column(c).slice(k, 1).flatten() for c in ("rows_a", "rows_b")]
                keys, copies = ([x.field(f).to_numpy() for x in sides] for f in ("key", "copies"))
                left, right = (units(matrix(x.field("vector"))) for x in sides)
                i, j = linked_pairs(left, right, axes.get(left.shape[1], np.eye(left.shape[1])), least)
                if batch.column("same")[k].as_py():
                    i, j = i[i != j], j[i != j]
                    links, keys = np.bincount(i, copies[0][j], len(left)), keys[0]
                else:
                    links = np.concatenate([np.bincount(i, copies[1][j], len(left)),
                                            np.bincount(j, copies[0][i], len(right))])
                    keys, j = np.concatenate(keys), j + len(left)
                own = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[own]), pa.array(links[own].astype(np.int64)), pa.array(keys[_roots(len(keys), i, j)][own])],
                    ["key", "links", "root"])

    placed = nodes.select("key", "copies", "vector", "dims")
    cell = [T.StructField(c, T.IntegerType()) for c in ("x", "y")]
    placed = placed.mapInArrow(place, T.StructType([*placed.schema, *cell]))
    held = saved(tiles(placed, ["dims", "x", "y"], ["key", "copies", "vector"], TILE), "vector-tiles")
    # Each pair of neighbouring cells is met from one side.
    ahead = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    left = (held.withColumn("_step", F.explode(ahead))
            .select("dims", (F.col("x") + F.col("_step.dx")).alias("x"), (F.col("y") + F.col("_step.dy")).alias("y"),
                    (F.col("tile") % SPREAD).alias("part"), F.col("tile").alias("tile_a"), F.col("rows").alias("rows_a"),
                    ((F.col("_step.dx") == 0) & (F.col("_step.dy") == 0)).alias("_own")))
    # A crowded cell's pairs are shared out by their first tile; the second goes wherever there is one.
    spot = ["dims", "x", "y", "part"]
    right = held.withColumnRenamed("rows", "rows_b").join(left.select(spot).distinct(), spot[:3])
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (left.repartition(tasks, *spot).join(right.repartition(tasks, *spot), spot)
             .filter("not _own or tile_a <= tile")
             .select("rows_a", "rows_b", F.expr("_own and tile_a = tile").alias("same")))
    return pairs.mapInArrow(compare, "key long, links long, root long")


def near_duplicate_vectors_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding with its group of near copies."""
    rows = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    return near_duplicate_vectors(rows).withColumnRenamed("id", "vec_id")
