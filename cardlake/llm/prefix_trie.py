"""The trie of the turns that conversations begin with, and what sharing their beginnings saves.

A node stands for all conversations that start with the same turns. It is named by a hash
of them that grows turn by turn: each turn's hash covers its place, so their sum tells
sequences apart, and running sums name every node of a conversation at once.

Sums over subtrees come from an Euler tour. Each node has an arc that enters it and one that
leaves it, and each arc knows the next. Blocks of neighbouring arcs are followed in numpy;
what remains is a list of the arcs where the tour enters a block, ranked by doubling their
reach in each round. Ranks give each arc its place on the tour, and a subtree's total is the
difference of the running sums at its two arcs. No step gathers a conversation, a node's
members or its children in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.mixing import word_count
from cardlake.llm.numbering import with_running_total
from cardlake.operators.relational import join_small
from cardlake.session import saved

#: Rows in a row that one task sums or follows.
BLOCK = 1 << 17
#: Bits of an id within one piece of a node's list of conversations.
PIECE_BITS = 12
#: Running sums whose values together name a sequence of turns.
PREFIX = ["_a", "_b", "_c", "_d"]


def _dealt(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows``, written in ranges of ``order``, with the number of their range in ``_range``."""
    return saved(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")


def with_places(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): each conversation's turns numbered from 1.

    They go by ``turn``, null first; equal ones by role and text. Null roles and texts become empty.
    """
    order = ["turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in order[1:]))
    rows = _dealt(rows, ["conv_id", *order])
    # A range continues at most one conversation of the ranges before it.
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "_range").count().withColumn("_before", F.sum("count").over(earlier))
              .filter("_before > 0").drop("count"))
    place = F.row_number().over(Window.partitionBy("_range", "conv_id").orderBy(*order)) + F.coalesce("_before", F.lit(0))
    return (rows.join(F.broadcast(before), ["conv_id", "_range"], "left")
            .select("conv_id", place.alias("place"), "role", "text"))


def _running(rows: DataFrame, key: Sequence[str], place: str, sums: Sequence[str]) -> DataFrame:
    """``rows`` with each column of ``sums`` added up over its key's rows up to this one; places have no gaps."""
    rows = rows.withColumn("_block", F.shiftright(place, BLOCK.bit_length() - 1))
    totals = rows.groupBy(*key, "_block").agg(*(F.sum(c).alias(c) for c in sums))
    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*key, "_block", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in sums)).filter("_block > 0")
    own = Window.partitionBy(*key, "_block").orderBy(place)
    found = join_small(rows.withColumns({c: F.sum(c).over(own) for c in sums}), before, [*key, "_block"], "left")
    return (found.withColumns({c: F.col(c) + F.coalesce(F.col(f"{c}_before"), F.lit(0)) for c in sums})
            .drop("_block", *(f"{c}_before" for c in sums)))


def _members(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, prefix, own, words): the nodes of each conversation; prefix less own is the parent's."""
    halves = {}
    for seed, (low, high) in enumerate((PREFIX[:2], PREFIX[2:])):
        mark = F.xxhash64(F.lit(seed), "depth", "role", "text")
        halves |= {low: mark.bitwiseAND(0xFFFFFFFF), high: F.shiftrightunsigned(mark, 32)}
    hashed = saved(turns.select("conv_id", F.col("place").cast("long").alias("depth"), "role", "text")
                   .select("conv_id", "depth", word_count(F.col("text")).alias("words"), *(v.alias(k) for k, v in halves.items()),
                           *(v.alias(f"{k}_own") for k, v in halves.items())), "turn-hashes")
    return saved(_running(hashed, ["conv_id"], "depth", PREFIX), "prefixes")


def _digests(ends: DataFrame) -> DataFrame:
    """(depth, prefix, ends_sha256) from (depth, prefix, conv_id): the ascending ids of a node, joined by commas.

    Ids are joined in pieces of neighbouring ones, and a node's pieces stream through one hash.
    """
    key = ["depth", *PREFIX]
    pieces = (ends.groupBy(*key, F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None

        def result(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in list(zip(*(r[0] for r in rows))) or [[]] * len(key)),
                                               pa.array([r[1] for r in rows], pa.string())], [*key, "ends_sha256"])

        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in [*key, "ids"])):
                if own == node:
                    found.update(b",")
                else:
                    if found:
                        done.append((node, found.hexdigest()))
                    node, found = own, hashlib.sha256()
                found.update(ids.encode())
            yield result(done)
        if found:
            yield result([(node, found.hexdigest())])

    schema = ", ".join(f"{c} long" for c in key) + ", ends_sha256 string"
    return pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "ids").mapInArrow(digest, schema)


def _followed(table: pa.Table) -> pa.Table:
    """Of one block's arcs: where following them leaves the block (null at the tour's end), and after how many steps."""
    arc, following = (table.column(c).to_numpy() for c in ("arc", "next"))
    order = np.argsort(arc)
    at = np.minimum(np.searchsorted(arc, following, sorter=order), len(arc) - 1)
    inside = arc[order[at]] == following
    last = np.where(inside, order[at], np.arange(len(arc)))
    steps = inside.astype(np.int64)
    while (last[last] != last).any():
        steps, last = steps + steps[last], last[last]
    leave = following[last]
    return (table.drop_columns(["next", "block"]).append_column("leave", pa.array(leave, mask=leave < 0))
            .append_column("steps", pa.array(steps + 1)))


def _with_tour_place(arcs: DataFrame) -> DataFrame:
    """``arcs`` (arc, next, ...) with ``place``: how many arcs the tour has passed before; -1 is the next of its last arc."""
    blocks = arcs.withColumn("block", F.shiftright("arc", BLOCK.bit_length() - 1))
    kept = ", ".join(f"{c} long" for c in arcs.columns if c != "next")
    followed = saved(blocks.groupBy("block").applyInArrow(_followed, f"{kept}, leave long, steps long"), "followed-arcs")
    entries = followed.select(F.col("leave").alias("arc")).filter("arc is not null").distinct()
    reach = saved(join_small(followed.select("arc", "leave", "steps"), entries, "arc", "left_semi"), "tour-reach")
    while not reach.filter("leave is not null").isEmpty():
        further = reach.select(F.col("arc").alias("leave"), F.col("leave").alias("_leave"), F.col("steps").alias("_steps"))
        reach = saved(join_small(reach, further, "leave", "left")
                      .select("arc", F.col("_leave").alias("leave"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")),
                      "tour-reach")
    rest = reach.select(F.col("arc").alias("leave"), F.col("steps").alias("_steps"))
    left = F.col("steps") + F.coalesce("_steps", F.lit(0))
    return join_small(followed, rest, "leave", "left").withColumn("place", followed.count() - left).drop("leave", "steps", "_steps")


def _linked(nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, parent, ...) with ``first_child``, ``n_children`` and ``sibling``, the parent's next child."""
    children = nodes.filter("parent is not null")
    ranges = _dealt(children.select("parent", "node"), ["parent", "node"])
    own = Window.partitionBy("_range").orderBy("parent", "node")
    # One row for each range: the first child of the next one.
    following = (ranges.groupBy("_range").agg(F.min(F.struct("parent", "node")).alias("_first"))
                 .withColumn("_first", F.lead("_first").over(Window.orderBy("_range"))))
    pair = F.coalesce(F.lead(F.struct("parent", "node")).over(own), F.col("_first"))
    siblings = (ranges.join(F.broadcast(following), "_range").withColumn("_next", pair)
                .select("node", F.when(F.col("_next.parent") == F.col("parent"), F.col("_next.node")).alias("sibling")))
    families = children.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    return nodes.join(siblings, "node", "left").join(families, "node", "left").fillna(0, ["n_children"])


def _subtree_sums(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """(node, weights): each weight summed over the node's subtree, from places on the Euler tour."""
    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    into: Column = F.coalesce(2 * F.col("first_child"), leave)
    out = F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1))
    arcs = nodes.select(F.inline(F.array(
        F.struct(enter.alias("arc"), into.alias("next"), *(F.col(c) for c in weights)),
        F.struct(leave.alias("arc"), out.alias("next"), *(F.lit(0).cast("long").alias(c) for c in weights)))))
    placed = saved(_with_tour_place(arcs).withColumns({f"{c}_own": F.col(c) for c in weights}), "tour")
    return (_running(placed, [], "place", weights).groupBy(F.shiftright("arc", 1).alias("node"))
            .agg(*((F.max(c) - F.min(c) + F.max(f"{c}_own")).alias(c) for c in weights)))


def placed_turns_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """As ``prefix_trie``, from turns that ``with_places`` numbered and a table of all conversation ids."""
    members = _members(turns)
    key = ["depth", *PREFIX]
    conversations = conversations.select("conv_id").filter("conv_id is not null").distinct()
    lasts = members.groupBy("conv_id").agg(F.max("depth").alias("depth"), *(F.max_by(c, "depth").alias(c) for c in PREFIX))
    ends = conversations.join(lasts, "conv_id", "left").fillna(0, key)

    root = (conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
            .select(*(F.lit(0).cast("long").alias(c) for c in key), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"),
                    *(F.lit(None).cast("long").alias(f"{c}_own") for c in PREFIX)))
    grouped = members.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
                                        *(F.max(f"{c}_own").alias(f"{c}_own") for c in PREFIX))
    nodes = saved(with_running_total(root.unionByName(grouped), [F.col("conv_id"), F.col("depth")], F.lit(1), "node"), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(c).alias(f"{c}_up") for c in PREFIX),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    up = nodes.withColumns({f"{c}_up": F.col(c) - F.col(f"{c}_own") for c in PREFIX}).drop(*(f"{c}_own" for c in PREFIX))
    up = saved(up.join(parents, ["depth", *(f"{c}_up" for c in PREFIX)], "left").drop(*(f"{c}_up" for c in PREFIX)), "parents")
    linked = saved(_linked(up).withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                                            "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "linked-nodes")
    sums = _subtree_sums(linked, ["n_leaves", "saved_tokens"])
    return (linked.drop("n_leaves", "saved_tokens").join(sums, "node").join(_digests(ends), key, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for the first d turns, each a role and a text, and the root at depth 0 for none.
    ``conv_id`` is the smallest conversation that begins so and ``parent_conv_id`` that of the node above;
    ``n_convs`` counts the conversations, ``n_children`` the nodes right below, ``n_leaves`` the childless nodes of the
    subtree, itself included. ``saved_tokens`` adds up, over the subtree, the words of a node's last text times the
    conversations beyond the first: what storing or computing them once saves. ``ends_sha256`` is the hash of the ids of
    conversations that end here, ascending and joined by commas.

    Turns go by ``turn``, null first, equal ones by role and text; a repeated row is a turn of its own. Null roles and
    texts count as empty. Rows without a conversation id are left out. An empty table gives an empty result.
    """
    turns = turns.filter("conv_id is not null")
    return placed_turns_trie(with_places(turns), turns)
