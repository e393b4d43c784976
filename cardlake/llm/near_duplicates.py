"""Near-duplicate documents by HyperMinHash sketches.

A document's set is its distinct runs of ``width`` words. The set's hashes are
dealt to buckets; each bucket keeps its smallest value as a 16-bit register: six
bits of leading zeros and ten bits of the mantissa that follows them. A bucket
that gets no hash draws its minimum from the whole set under a hash of its own,
so that each register of two documents agrees with probability equal to their
Jaccard similarity, for short documents too.

Bands of registers propose pairs. The share of equal registers, less the
collisions expected of unequal minima, estimates the similarity and discards
what is clearly below the threshold; whatever remains is confirmed on the full
sets. Identical sets are one node throughout, so copies cost nothing extra.

Within a band's group each member is compared with a few typical members, not with
every other one. Where a group then still holds several components, its members are
compared across components in tiles, and only confirmed links leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.vectors import tiles
from cardlake.llm.words import U64, shingle_hashes, text_slices, word_hashes
from cardlake.operators.components import connected_components
from cardlake.operators.relational import join_small
from cardlake.session import rows_per_batch, saved

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Estimates are discarded this many standard errors below the threshold.
MARGIN = 4.0
#: Typical members of a band's group that all others are compared with.
HUBS = 4
TILE = 256
#: Pairs of tiles, and pairs of full sets, that a task holds at a time.
PAIRS_AT_ONCE, SETS_AT_ONCE = 8, 256

_MULTIPLIERS = np.random.default_rng(71).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | U64(1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    return np.unique(shingle_hashes(words, width))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty set of 64-bit hashes."""
    values = np.full(REGISTERS, 1 << 32, U64)
    bucket = ((shingles & U64(0xFFFFFFFF)) * U64(REGISTERS)) >> U64(32)
    np.minimum.at(values, bucket.astype(np.intp), shingles >> U64(32))
    empty = np.flatnonzero(values == U64(1 << 32))
    for own in np.array_split(empty, 1 + len(empty) * len(shingles) // 1_000_000):
        if len(own):
            values[own] = ((shingles[:, None] * _MULTIPLIERS[own]) >> U64(32)).min(axis=0)
    fraction, exponent = np.frexp(values.astype(np.float64))
    mantissa = np.where(values > 0, (fraction * 2 - 1) * (1 << MANTISSA), 0).astype(np.uint16)
    return ((32 - exponent).astype(np.uint16) << MANTISSA) | mantissa


def _sketch_schema(id_type: T.DataType) -> T.StructType:
    return (T.StructType().add("id", id_type).add("n_shingles", T.LongType())
            .add("set_a", T.LongType()).add("set_b", T.LongType()).add("registers", T.BinaryType()))


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, registers): set_a and set_b together identify the set."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, held = [], [], []
            for _, raw in text_slices(batch.column(1).to_pylist()):
                words, first = word_hashes(raw)
                for a, b in zip(first[:-1], first[1:]):
                    shingles = shingle_set(words[a:b], width)
                    sizes.append(len(shingles))
                    marks.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    held.append(registers(shingles).tobytes() if len(shingles) else None)
            mark = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(mark[:, 0]), pa.array(mark[:, 1]),
                 pa.array(held, pa.binary())], ["id", "n_shingles", "set_a", "set_b", "registers"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(sketch, _sketch_schema(source.schema["id"].dataType))


def _bands() -> Column:
    """The bands of a row's registers: each one's number and hash."""
    width = 2 * ROWS
    return F.array(*(F.struct(F.lit(b).alias("number"), F.xxhash64(F.expr(f"substring(registers, {1 + b * width}, {width})")).alias("hash"))
                     for b in range(BANDS)))


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (one row per pair), corrected for chance collisions.

    Two unequal minima share a register with a probability that depends on the
    set sizes through their ratio only.
    """
    agree = (left == right).mean(axis=1)
    chance = 0.72 / (1 << MANTISSA) * n_left * n_right / (n_left + n_right) ** 2.0
    return (agree - chance) / (1 - chance)


def _least_estimate(percent: int) -> float:
    share = percent / 100
    return share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    least = _least_estimate(percent)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                               for c in ("registers_a", "registers_b"))
                found = estimated_similarity(left, right, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
                yield batch.select(["a", "b"]).filter(pa.array(found >= least))

    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                        F.col("registers").alias(f"registers_{side}")), side)
    # Sizes alone bound the similarity from above.
    pairs = pairs.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return pairs.mapInArrow(keep, pairs.select("a", "b").schema).distinct()


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles): the sorted 64-bit hashes of each text's set."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, raw in text_slices(batch.column(1).to_pylist()):
                words, first = word_hashes(raw)
                found += [shingle_set(words[a:b], width).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(hashed, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def _reach(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` share at least ``percent`` percent of their union with ``own``."""
    sizes = np.array([len(x) for x in others])
    every = np.concatenate(others)
    hit = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    common = np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(own) + sizes - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x, U64) for x in batch.column(c).to_pylist()] for c in ("shingles_a", "shingles_b"))
            keep = [bool(_reach(a, [b], percent)[0]) for a, b in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    schema = pairs.select("a", "b").schema
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return pairs.mapInArrow(confirm, schema)


def _across(rows: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between components within each band, from (band, key, component, registers, shingles)."""
    least = _least_estimate(percent)
    held = saved(tiles(rows, ["band"], ["key", "component", "registers", "shingles"], TILE), "band-tiles")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sides = [batch.column(c).slice(k, 1).flatten() for c in ("others", "rows")]
                marks = [np.frombuffer(b"".join(x.field("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in sides]
                sets = [[np.frombuffer(x, U64) for x in side.field("shingles").to_pylist()] for side in sides]
                sizes = np.array([len(x) for x in sets[1]])
                groups = sides[1].field("component").to_numpy(zero_copy_only=False)
                found = [], []
                for i, (mark, own, group) in enumerate(zip(marks[0], sets[0], sides[0].field("component").to_pylist())):
                    likely = estimated_similarity(mark[None], marks[1], np.array([len(own)]), sizes) >= least
                    at = np.flatnonzero(likely & (groups != group))
                    # A pair that shares several bands is confirmed in the first of them.
                    same = (marks[1][at].reshape(-1, BANDS, ROWS) == mark.reshape(BANDS, ROWS)).all(axis=2)
                    at = at[same.argmax(axis=1) == batch.column("number")[k].as_py()]
                    if len(at):
                        at = at[_reach(own, [sets[1][j] for j in at], percent)]
                        found[0].extend([i] * len(at))
                        found[1].extend(at.tolist())
                yield pa.RecordBatch.from_arrays([side.field("key").take(pa.array(x, pa.int64())) for side, x in zip(sides, found)],
                                                 ["a", "b"])

    last = held.groupBy("band").agg(F.max("tile").alias("_last"))
    left = (held.join(last, "band").withColumn("tile", F.explode(F.sequence("tile", "_last")))
            .select("band", "tile", F.col("rows").alias("others")))
    kind = rows.schema["key"].dataType.simpleString()
    return left.join(held, ["band", "tile"]).withColumn("number", F.col("band.number")).mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their sets of ``width``-word runs share at least
    ``percent`` percent of their union; a component is whatever links connect,
    named by its smallest id, and ``kept`` marks the row whose id that is. A text of
    fewer words is one run; one without words, or null, is a component of its own.
    Rows that share an id count as one document whose links add up. A row without
    an id takes its copies' component, else null, and is never kept. An empty table
    gives an empty result.
    """
    found = saved(sketches(docs, id_col, text_col, width), "sketches")
    filled = found.filter("n_shingles > 0")
    nodes = saved(filled.filter("id is not null").groupBy("set_a", "set_b")
                  .agg(F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                       F.first("registers").alias("registers")), "sketch-nodes")
    labels = _components(docs, nodes, id_col, text_col, width, percent)
    named = (nodes.join(labels, "node", "left")
             .select("set_a", "set_b", F.coalesce("component", "node").alias("_component")))
    joined = found.join(named, ["set_a", "set_b"], "left")
    own = joined.withColumn("_component", F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("id")))
    return own.select("id", "n_shingles", F.col("_component").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("_component"), F.lit(False)).alias("kept"))


def _components(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str, width: int,
                percent: int) -> DataFrame:
    """(node, component) of the nodes that links join to others."""
    bands = nodes.select("node", F.explode(_bands()).alias("band"))
    shared = (bands.groupBy("band").agg(F.min("node").alias("_lo"), F.max("node").alias("_hi"), F.count(F.lit(1)).alias("size"))
              .filter("_lo <> _hi"))
    members = saved(bands.join(shared.select("band", "size"), "band"), "band-members")
    # The typical member of a group shares the most bands with the others, so it links to most of them.
    central = saved(members.groupBy("node").agg(F.sum("size").alias("central")), "central-nodes")
    wanted = central.select(F.col("node").alias("id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = saved(_sets(join_small(texts, wanted, "id", "left_semi"), width), "band-sets")

    order = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("central"), "node"))
    hubs = (members.join(central, "node").withColumn("_rank", order).filter(F.col("_rank") <= HUBS)
            .select("band", F.col("node").alias("_hub")))
    pairs = (members.join(hubs, "band").filter("node <> _hub")
             .select(F.least("node", "_hub").alias("a"), F.greatest("node", "_hub").alias("b")).distinct())
    likely = saved(_likely(pairs, nodes, percent), "likely-pairs")
    with rows_per_batch(docs.sparkSession, SETS_AT_ONCE):
        links = saved(_confirmed(likely, sets, percent), "links")
    labels = saved(connected_components(links, "a", "b"), "link-components")

    # With so few members, every pair of a group has a hub in it.
    rows = (members.filter(F.col("size") > HUBS + 1).join(labels, "node", "left")
            .select("band", "node", F.coalesce("component", "node").alias("component")))
    several = (rows.groupBy("band").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"))
               .filter("_lo <> _hi"))
    rows = saved(rows.join(several.select("band"), "band", "left_semi"), "open-bands")
    if rows.isEmpty():
        return labels
    rows = (rows.join(nodes.select("node", "registers"), "node").join(sets.withColumnRenamed("id", "node"), "node")
            .withColumnRenamed("node", "key"))
    across = _across(rows, percent)
    with rows_per_batch(docs.sparkSession, PAIRS_AT_ONCE):
        more = saved(across, "links")
    return labels if more.isEmpty() else connected_components(links.unionByName(more), "a", "b")


def near_duplicates_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its group of near copies on word pairs."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return near_duplicates(docs, width=2).withColumnRenamed("id", "doc_id")
