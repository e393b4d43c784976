"""Mixing sources to target weights by capped water-filling.

The sources share the corpus size in proportion to their weights. A source whose
share would repeat its documents more than ``most`` times stops there, and the
others share the excess by weight, until none is above its cap. Each document is
then taken as many whole times as its source's target asks for; the rest of the
target comes from a seeded order of the source's documents, of which the last
gives only the words still missing, so a source meets its target to a word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.numbering import with_running_total
from cardlake.operators.relational import join_small
from cardlake.session import saved

WORD = r"[^\x20\x09-\x0D]+"
#: A source's seeded order is split into this many ranges, each summed on its own.
RANGES = 4096


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    ``weights`` go to the sources in code point order, null last, and repeat.
    """
    ranked = with_running_total(sizes, [F.col("source").asc_nulls_last()], F.lit(1), "_index")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_index") % len(weights) + 1).cast("int"))
    ranked = saved(ranked.withColumn("_weight", weight).drop("_index"), "source-weights")
    cap = F.col("source_size") * float(most)
    total, level, capped = None, 0.0, -1
    while True:
        stops = cap <= F.col("_weight") * level
        found = ranked.agg(F.sum("source_size"), F.count_if(stops), F.sum(F.when(stops, cap)),
                           F.sum(F.when(~stops, F.col("_weight")))).first()
        if found[1] == capped or not found[0] or not found[3]:
            break
        total, capped = found[0], found[1]
        level = (total - (found[2] or 0.0)) / found[3]
    return ranked.withColumn("target", F.least(cap, F.col("_weight") * level)).drop("_weight")


def mixed(docs: DataFrame, weights: Sequence[float], most: float = 3, seed: int = 0, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, taken) for every row of ``docs``; sizes count words.

    ``taken`` is the number of words that the mix takes from the document, repeats
    counted: at most ``most`` times its size, and 0 for a text that is empty or null.
    Documents without a source form a source of their own. Repeated rows count
    each; an empty table gives an empty result. The same rows and seed give the
    same mix.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")), "document-sizes")
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most),
                    "source-targets")
    place = F.xxhash64(F.lit(seed), "id", "size")
    rows = rows.withColumns({"_place": place, "_range": F.pmod(F.shiftright(place, 40), F.lit(RANGES))})
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).alias("r")
              .join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .select(F.col("r.source").alias("_source"), F.col("_range").alias("_own_range"), "_offset",
                      "source_size", "target"))
    within = (Window.partitionBy("source", "_range").orderBy("_place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    whole = F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0))
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("_offset") - F.col("_before")))
    return (rows.join(ranges, F.expr("source <=> _source and _range = _own_range"))
            .select("id", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken")))


def repeated(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each document as often as ``mix`` takes its words, to the nearest whole number.

    Rows that share an id, or have none, share one number; give ``mixed`` and this a column that tells them apart.
    """
    times = (mix.groupBy("id").agg(F.sum("taken").alias("_taken"), F.sum("size").alias("_size"))
             .select(F.col("id").alias("_id"), F.round(F.try_divide("_taken", F.col("_size"))).cast("int").alias("_times"))
             .filter("_times > 0"))
    joined = join_small(docs, times, F.col(id_col).eqNullSafe(F.col("_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_id", "_times", "_copy")


def mixed_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents mixed with weights 5, 2 and 1 in turn, at most three repeats."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return mixed(docs, weights=(5, 2, 1)).withColumnRenamed("id", "doc_id")
