"""From raw documents to token ids, in stages that each read what the one before wrote.

``STAGES`` lists (name, function); a function takes (spark, docs, table_dir), where ``docs`` has the
columns of the ``documents`` table and ``table_dir`` holds the labels. All but the last return those
columns again. ``run`` applies the stages to ``documents`` and writes each result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.language_id import UNKNOWN, fit_language_network, with_language
from cardlake.llm.merge_replay import read_rank_file, with_token_ids
from cardlake.llm.mixing import mixed, repeated
from cardlake.llm.near_duplicates import near_duplicates
from cardlake.llm.toxicity import fit_toxicity, labelled_sample, with_toxicity
from cardlake.operators.relational import join_small
from cardlake.session import saved

TOXIC = 0.7
#: Documents whose language is less likely than this are dropped.
LEAST_LANGUAGE = 0.5
WEIGHTS, MOST_REPEATS = (5, 2, 1), 3
NEEDED = ["doc_id", "text", "source", "lang"]


def whole_rows(stage: Callable) -> Callable:
    """``stage`` with all columns but NEEDED put away in one, so that none is lost or clashes whatever its name."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in NEEDED]
        apart = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None)
        packed = docs.select(*(c for c in NEEDED if c in docs.columns), apart.alias("others"))
        found = stage(spark, packed, table_dir)
        return found.select(*(F.col("others")[c].alias(c) if c in others else c for c in docs.columns))

    return run_stage


@whole_rows
def without_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose toxicity stays below TOXIC; null and empty texts stay."""
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    scored = with_toxicity(docs, fit_toxicity(labelled_sample(docs, labels)), score="_toxicity")
    return scored.filter((F.col("_toxicity") < TOXIC) | (F.coalesce(F.length("text"), F.lit(0)) == 0)).drop("_toxicity")


@whole_rows
def with_known_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents written in a language that the labelled ones have; null texts and those without letters go."""
    found = with_language(docs, fit_language_network(docs), label="_lang_pred", score="_lang_score")
    known = (F.col("_lang_pred") != UNKNOWN) & (F.col("_lang_score") >= LEAST_LANGUAGE)
    return found.filter(known).drop("_lang_pred", "_lang_score")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or a hash of id and text where there is none or different texts share it."""
    hashed = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    texts = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("_low"), F.max(F.xxhash64("text")).alias("_high"))
    shared = saved(texts.filter("_low <> _high"), "shared-ids")
    if not shared.isEmpty():
        docs = join_small(docs, shared.select("doc_id", F.lit(True).alias("_shared")), "doc_id", "left")
        return docs.withColumn("_key", F.when(F.col("_shared"), hashed).otherwise(F.coalesce("doc_id", hashed))).drop("_shared")
    return docs.withColumn("_key", F.coalesce("doc_id", hashed))


@whole_rows
def without_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Documents that have no id, or share one, are told apart by their text.
    """
    keyed = with_key(docs)
    groups = near_duplicates(keyed, id_col="_key").filter("kept")
    kept = saved(groups.groupBy(F.col("id").alias("_key")).agg((F.count(F.lit(1)) > 1).alias("_repeated")), "kept-documents")
    result = join_small(keyed, kept, "_key")
    if not kept.filter("_repeated").isEmpty():
        result = result.filter("not _repeated").unionByName(result.filter("_repeated").dropDuplicates(["_key"]))
    return result.select(*docs.columns)


@whole_rows
def mixed_by_source(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights."""
    keyed = with_key(docs)
    mix = saved(mixed(keyed, WEIGHTS, MOST_REPEATS, id_col="_key"), "mix")
    return repeated(keyed, mix, id_col="_key").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Each document's token ids, their number, and the text decoded from them."""
    coded = with_token_ids(docs.select("doc_id", "source", "lang", "text"), read_rank_file(), decoded_col="decoded")
    return coded.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_known_language),
    ("near copies", without_near_copies),
    ("mixing", mixed_by_source),
    ("encoding", encoded),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, table_dir), f"stage-{name.replace(' ', '-')}")
    return docs
