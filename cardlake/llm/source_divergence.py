"""How far the wording of each source departs from the other sources of its language.

A language keeps the terms of at least ``least_docs`` of its documents. A group, which is
one source within a language, gives each kept term the smoothed probability of its count.
The distance of two groups adds ``(p - q)**2 / q`` over all kept terms.

That sum depends on a term only through its two counts. So each group stores, for every
count, a bitmap of the terms that it counts that often, in pieces of 64 terms. AND and a
population count of two groups' pieces give the number of terms in each cell of counts;
terms that a group lacks follow from the totals. Terms are numbered by frequency, so those
of one piece have few different counts. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.operators.relational import join_small
from cardlake.session import saved

TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Probabilities are whole numbers of this fraction.
SCALE = 1_000_000_000
#: Counted terms that a task holds before it passes them on.
HELD_TERMS = 500_000
#: Kept terms, over all languages, that one task numbers, about.
PART_TERMS = 100_000


def term_counts(docs: DataFrame) -> DataFrame:
    """From (lang, source, text): (lang, source, term, n, n_docs), possibly in several rows to be added.

    Each group has a row with a null term as well, so that groups without terms are known.
    """

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, n_docs) in found.items():
            size = len(words) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, size), pa.repeat(source, size), pa.array([None, *words], pa.string()),
                 pa.array([0, *words.values()], pa.int64()), pa.array([0, *(n_docs[w] for w in words)], pa.int64())],
                ["lang", "source", "term", "n", "n_docs"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in range(3))):
                words, n_docs = found[lang.as_py(), source.as_py()]
                own = TERM.findall(text.as_py().encode("utf-8", "replace").lower())
                words.update(own)
                n_docs.update(set(own))
            if sum(len(words) for words, _ in found.values()) > HELD_TERMS:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    return docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")


def probability(count: Column | str, total: Column | str, n_terms: Column | str) -> Column:
    """The smoothed share of ``count`` in ``total``, as a whole number of 1 / SCALE; 1 where no terms are kept."""
    count, total, n_terms = (F.col(x) if isinstance(x, str) else x for x in (count, total, n_terms))
    return 1 + F.coalesce(_quotient(SCALE * (count + 1), F.nullif(total + n_terms, F.lit(0))), F.lit(0))


def _quotient(a: Column, b: Column) -> Column:
    """Whole-number division of values that are not negative."""
    return F.call_function("div", a, b)


def distance(p: Column, q: Column) -> Column:
    return _quotient((p - q) * (p - q), q)


def _levels(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, part, piece, source, p, none, bits): the terms that a source counts equally often, 64 terms in a piece.

    ``p`` is their probability, and ``none`` that of a term which the source lacks.
    """
    parts = 1 + terms.count() // PART_TERMS
    order = Window.partitionBy("lang", "part").orderBy(F.desc("lang_n"), "term")
    placed = (terms.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
              .withColumn("place", F.dense_rank().over(order) - 1))
    bits = (placed.groupBy("lang", "part", F.expr("place div 64").alias("piece"), "source", "n")
            .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits")))
    return (join_small(bits, groups, ["lang", "source"])
            .select("lang", "part", "piece", "source", probability("n", "total", "n_terms").alias("p"), "none", "bits"))


def _distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language.

    With all terms at first taken as missing from both, each term that a source has changes the sum by
    a known step, and each that both have by a further one.
    """
    levels = saved(_levels(terms, groups), "count-levels")
    others = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"), "n_terms")
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "none", "other_none"))

    base = join_small(groups.drop("n_terms"), others, "lang").filter("source < other").select(
        "lang", "source", "other", (F.col("n_terms") * distance(p0, q0)).alias("value"),
        (F.col("n_terms") * distance(q0, p0)).alias("back"))
    sizes = levels.groupBy("lang", "source", "p", "none").agg(F.sum(F.bit_count("bits")).alias("n"))
    single = join_small(sizes, others, "lang").filter("source <> other").select(
        "lang", "source", "other", (F.col("n") * (distance(p, q0) - distance(p0, q0))).alias("value"),
        (F.col("n") * (distance(q0, p) - distance(q0, p0))).alias("back"))
    right = levels.select("lang", "part", "piece", F.col("source").alias("other"), F.col("p").alias("q"),
                          F.col("none").alias("other_none"), F.col("bits").alias("other_bits"))
    common = F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))
    both = (levels.join(right, ["lang", "part", "piece"]).filter("source < other").withColumn("n", common).filter("n > 0")
            .select("lang", "source", "other",
                    (F.col("n") * (distance(p, q) - distance(p, q0) - distance(p0, q) + distance(p0, q0))).alias("value"),
                    (F.col("n") * (distance(q, p) - distance(q0, p) - distance(q, p0) + distance(q0, p0))).alias("back")))
    sums = (base.unionByName(single).unionByName(both).groupBy("lang", "source", "other")
            .agg(F.sum("value").alias("value"), F.sum("back").alias("back")))
    ways = F.inline(F.array(F.struct("source", F.col("other").alias("item"), "value"),
                            F.struct(F.col("other").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))))
    return sums.select("lang", ways).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source within every language of ``docs``.

    Part ``pair`` has the distance to each other source of the language. Part ``term`` has the ``top`` terms that the
    source uses more than its language does, by their share of the distance to the language as a whole. Terms are runs
    of letters and non-ASCII characters with A-Z lower-cased. Ranks run from the largest value; ties go by item.

    A null language, source or text counts as empty, which makes an empty language or source a group like any other.
    Repeated rows count each time. A group whose documents have no kept term still has its distances, all zero if its
    language keeps no term. An empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    # Dealt by term, the rows of one term meet for both sums, at most one a source and task.
    by_term = Window.partitionBy("lang", "term")
    counted = (term_counts(texts).repartition("lang", "term").groupBy("lang", "source", "term")
               .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
               .withColumn("lang_n", F.sum("n").over(by_term)).withColumn("_docs", F.sum("n_docs").over(by_term))
               .withColumn("_first", F.row_number().over(by_term.orderBy("source")) == 1))
    counted = saved(counted.filter((F.col("_docs") >= least_docs) | F.col("term").isNull())
                    .select("lang", "source", "term", "n", "lang_n", "_first"), "term-counts")
    terms = counted.filter("term is not null")
    langs = counted.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if(F.col("_first") & F.col("term").isNotNull()).alias("n_terms"))
    groups = saved(join_small(counted.groupBy("lang", "source").agg(F.sum("n").alias("total")), langs, "lang")
                   .withColumn("none", probability(F.lit(0), "total", "n_terms")), "groups")

    usual = probability("lang_n", "lang_total", "n_terms")
    marked = (join_small(terms, groups, ["lang", "source"]).withColumn("_p", probability("n", "total", "n_terms"))
              .withColumn("_q", usual).filter("_p > _q")
              .select("lang", "source", F.col("term").alias("item"), distance(F.col("_p"), F.col("_q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    distances = _distances(terms, groups.drop("lang_total"))
    return ranked(distances, "pair").unionByName(ranked(marked, "term").filter(F.col("rank") <= top))


def source_divergence_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The distances between the sources of each language, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{table_dir}/documents.parquet"))
