"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard drawn
from its id. In each round the linked documents of a group look at where their
neighbours are and move to the shard that holds most of them and has room for the
rest, or else towards the larger parts; a shard that is asked for more than its
quota leaves admits a matching share.
Copies of one text in one shard move alike, so a group of any size is a few rows
(one per shard) here. Rounds end when no document wants to move, or when moves no
longer bring groups together.

A last pass makes the counts equal to within one: shards over their quota hand
on documents without links first, then whole runs of a group, to those below it.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.session import saved

#: Rows of a shard that one task numbers, about.
NUMBERED_ROWS = 100_000
#: Rounds in a row without fewer parts of groups that end the moves. Which moves are admitted is drawn, so one says little.
IDLE_ROUNDS = 3


def _by_shard(values: dict[int, float], shards: int, shard: str = "shard") -> Column:
    return F.element_at(F.array(*(F.lit(float(values.get(s, 0))) for s in range(shards))), F.col(shard) + 1)


def _totals(cells: DataFrame, column: str, amount: str) -> dict[int, int]:
    """One entry per shard."""
    return dict(map(tuple, cells.groupBy(column).agg(F.sum(amount)).collect()))


def _gathered(cells: DataFrame, shards: int, quota: int) -> DataFrame:
    """Move (group, home, shard, copies) between shards until no group can come closer together."""
    fewest, idle = None, 0
    for turn in count():
        held = cells.groupBy("group", "shard").agg(F.sum("copies").alias("held"))
        found = held.groupBy("shard").agg(F.sum("held").alias("load"), F.count(F.lit(1)).alias("parts")).collect()
        parts = sum(r.parts for r in found)
        fewest, idle = (parts, 0) if fewest is None or parts < fewest else (fewest, idle + 1)
        if idle == IDLE_ROUNDS:
            break
        load = {r.shard: r.load for r in found}
        room = {s: max(0, quota - load.get(s, 0)) for s in range(shards)}
        missing = F.sum("held").over(Window.partitionBy("group")) - F.col("held")
        free = _by_shard(room, shards)
        best = (held.withColumn("_whole", missing <= free).filter(F.col("_whole") | (free > 0)).groupBy("group")
                .agg(F.max(F.struct("_whole", "held", (-F.col("shard")).alias("_low"))).alias("_best"))
                .select("group", "_best._whole", F.col("_best.held").alias("_most"), (-F.col("_best._low")).alias("_to")))
        # A group that fits into one shard moves there whole; of others, each part joins a larger one.
        larger = (F.col("_most") > F.col("held")) | ((F.col("_most") == F.col("held")) & (F.col("_to") < F.col("shard")))
        wish = (F.col("_to") != F.col("shard")) & (F.col("_whole") | larger)
        wishes = saved(cells.join(held, ["group", "shard"]).join(best, "group", "left")
                       .withColumn("_to", F.when(wish, F.col("_to"))), "shard-wishes")
        asked = _totals(wishes.filter("_to is not null"), "_to", "copies")
        if not asked:
            break
        admitted = {s: min(1.0, room[s] / n) for s, n in asked.items()}
        draw = F.pmod(F.xxhash64("group", "home", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        moves = F.col("_to").isNotNull() & (draw < _by_shard(admitted, shards, "_to"))
        cells = wishes.select("group", "home", F.when(moves, F.col("_to")).otherwise(F.col("shard")).alias("shard"),
                              "copies")
    return cells


def sharded(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    The law is ``rows``: shards hold equal counts, to within one. ``size`` is the
    text's UTF-8 bytes plus 16 and ``slot`` numbers a shard's documents from 0. A null
    text has no bytes and no links. Repeated rows count each; an empty table gives
    an empty result. ``grown_shard`` is null: another shard moves documents between all.
    """
    text = F.encode(F.col(text_col).cast("string"), "UTF-8")
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))).alias("_text"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("home")), F.lit(shards)).cast("int").alias("home"),
    ).withColumn("group", F.when(F.col("_text").isNotNull(), F.concat_ws(".", "_text.a", "_text.b", "size", "text_crc32")))
        .drop("_text"), "shard-rows")
    groups = rows.filter("group is not null").groupBy("group", "home").agg(F.count(F.lit(1)).alias("copies"))
    linked = groups.groupBy("group").agg(F.sum("copies").alias("_all")).filter("_all > 1")
    cells = saved(groups.join(linked, "group", "left_semi").withColumn("shard", F.col("home")), "shard-cells")
    total = rows.count()
    quota = {s: total // shards + (s < total % shards) for s in range(shards)}
    cells = saved(_gathered(cells, shards, total // shards), "shard-moves")
    placed = rows.join(cells.select("group", "home", "shard"), ["group", "home"], "left")
    linked_last = F.col("shard").isNotNull().cast("int")
    split = max(1, total // shards // NUMBERED_ROWS)
    placed = saved(placed.select(
        "id", "size", "text_crc32", "group", F.coalesce("shard", "home").alias("shard"), linked_last.alias("_linked"),
        F.pmod(F.xxhash64(F.coalesce("group", F.col("id").cast("string"))), F.lit(split)).alias("_run"),
        F.pmod(F.xxhash64("id"), F.lit(split)).alias("_part")), "shard-places")
    return _evened(placed, shards, quota)


def _evened(placed: DataFrame, shards: int, quota: dict[int, int]) -> DataFrame:
    """Number each shard's documents and pass those over the quota on to shards below it."""
    keys = ["shard", "_linked", "_run", "_part"]
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    load = _totals(counts, "shard", "_rows")
    over = {s: max(0, load.get(s, 0) - quota[s]) for s in range(shards)}
    stay = {s: load.get(s, 0) - over[s] for s in range(shards)}
    free = [(s, quota[s] - stay[s]) for s in range(shards) if quota[s] > stay[s]]
    sent_before = dict(zip(range(shards), accumulate((over[s] for s in range(shards)), initial=0)))
    starts = list(accumulate((n for _, n in free), initial=0))[:-1]
    earlier = Window.partitionBy("shard").orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    order = Window.partitionBy(*keys).orderBy("group", "id")
    numbered = (placed.withColumn("_place", F.row_number().over(order) - 1).join(offsets, keys)
                .withColumn("_place", F.col("_place") + F.col("_offset")))
    kept_place = F.col("_place") - _by_shard(over, shards).cast("long")
    shard, slot = F.col("shard"), kept_place
    if free:
        handed = F.col("_place") + _by_shard(sent_before, shards).cast("long")
        taker = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("_handed")))
        numbered = numbered.withColumn("_handed", handed).withColumn("_taker", taker)
        pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("_taker"))
        leaves = kept_place < 0
        shard = F.when(leaves, pick([s for s, _ in free])).otherwise(shard)
        slot = F.when(leaves, F.col("_handed") - pick(starts) + pick([stay[s] for s, _ in free])).otherwise(slot)
    return numbered.select("id", "size", "text_crc32", F.lit("rows").alias("law"), shard.cast("int").alias("shard"),
                           slot.cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in 40 shards of equal counts."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return sharded(docs, shards=40).withColumnRenamed("id", "doc_id")
