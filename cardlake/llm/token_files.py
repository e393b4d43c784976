"""Token ids of a corpus in compact files, coded by shared symbol frequencies.

``write_token_files`` writes two Parquet tables that any store Spark reads can hold.
``frequencies`` has the count of each id in the corpus. ``blocks`` has one row per
block of whole documents, in ascending document id: its part and place in the
part, the documents' ids and lengths, the coded words with the lanes' states at
checkpoints, and a CRC-32 of the ids. Blocks are independent of each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlake.llm.range_coder import LANES, FrequencyTable
from cardlake.llm.word_ids import WordEncoder
from cardlake.session import scratch_path

BLOCK_TOKENS = 1 << 18
_BLOCK = ("part int, place long, ids array<{kind}>, sizes array<int>, words binary, states binary, offsets array<long>, "
          "crc long")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer, _id_type(Tokenizer.from_str(tokenizer).get_vocab_size()))


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def encoded(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, tokens): each whole text's ids and then ``end_id``, in two bytes each where the vocabulary allows."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_id], _id_type(Tokenizer.from_str(tokenizer).get_vocab_size())).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            tokens = [encoder.ids(x) + end for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["id", "tokens"])

    return source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, tokens binary")


def _counts(tokens: DataFrame, kind: str) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            total, found = (total, found) if len(total) >= len(found) else (found, total)
            total[: len(found)] += found
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(total[own])], ["token", "count"])

    return tokens.select("tokens").mapInArrow(count, "token int, count long").groupBy("token").agg(F.sum("count").alias("count"))


def _table(spark: SparkSession, path: str) -> FrequencyTable:
    """One row per id of the vocabulary, so it fits any process."""
    counts = spark.read.parquet(f"{path}/frequencies").toArrow()
    return FrequencyTable(*(counts[c].to_numpy() for c in ("token", "count"))) if len(counts) else None


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text with ``tokenizer`` (the content of a tokenizer's JSON file) into new files under ``path``.

    Ids of documents must be numbers; those without one come first. A null text counts as
    empty and has its end id only. Repeated rows are kept. An empty table gives empty files.
    """
    spark = docs.sparkSession
    kind = _id_type(Tokenizer.from_str(tokenizer).get_vocab_size())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts or [])))), lambda cut: cut < F.col("id"))) if cuts else F.lit(0)
    tokens = encoded(docs, tokenizer, end_id, id_col, text_col)
    tokens = tokens.withColumn("part", F.when(F.col("id").isNull(), -1).otherwise(part).cast("int"))
    ordered = (tokens.repartition(parts, "part").sortWithinPartitions("part", "id", "tokens")
               .withColumn("place", F.monotonically_increasing_id()))
    held = scratch_path(spark, "token-ids")
    ordered.write.option("compression", "zstd").parquet(held)
    ordered = spark.read.schema(ordered.schema).parquet(held)
    _counts(ordered, kind).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark, path))

    def block(part: int, place: int, ids: list, tokens: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        own = np.frombuffer(b"".join(tokens), kind)
        words, states, offsets = table.value.encode(own)
        sizes = [len(x) // own.itemsize for x in tokens]
        row = [part, place, ids, sizes, words.tobytes(), states.tobytes(), offsets.tolist(), zlib.crc32(own.astype("<u4"))]
        types = [pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary(), pa.binary(),
                 pa.list_(pa.int64()), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                          ["part", "place", "ids", "sizes", "words", "states", "offsets", "crc"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, size, first, last = [], [], 0, None, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for doc, own, part, place in zip(*(batch.column(c).to_pylist() for c in ("id", "tokens", "part", "place"))):
                # A block ends where it is full or where the next row of the order is in another task.
                if ids and (size >= 2 * BLOCK_TOKENS or last != (part, place - 1)):
                    yield block(*first, ids, tokens, id_type)
                    ids, tokens, size = [], [], 0
                if not ids:
                    first = part, place
                ids.append(doc)
                tokens.append(own)
                size += len(own)
                last = part, place
        if ids:
            yield block(*first, ids, tokens, id_type)

    schema = _BLOCK.format(kind=ordered.schema["id"].dataType.simpleString())
    (ordered.select("id", "tokens", "part", "place").mapInArrow(encode, schema)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, tokens) of every document in the files under ``path``.

    ``start`` is the number of ids of all documents before it and ``tokens`` has the ids as
    little-endian unsigned 32-bit integers. A block whose checksum fails stops the read.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    table = spark.sparkContext.broadcast(_table(spark, path))
    n = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    sizes = blocks.select("part", "place", n.alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("_n").alias("_n"))
             .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(parts, "part")
              .select("part", "place", (F.col("_earlier") + F.col("_within")).alias("start")))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy()
                words, states = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (("words", "<u4"), ("states", "<u8")))
                tokens = table.value.decode(words, states.reshape(-1, LANES), batch.column("offsets")[i].values.to_numpy(),
                                            int(sizes.sum())).astype("<u4")
                if zlib.crc32(tokens) != batch.column("crc")[i].as_py():
                    raise ValueError(f"block {batch.column('part')[i]}/{batch.column('place')[i]} is damaged")
                ends = np.cumsum(sizes, dtype=np.int64)
                held = [tokens[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(batch.column("start")[i].as_py() + ends - sizes),
                     pa.array(sizes.astype(np.int64)), pa.array(held, pa.binary())], ["id", "start", "n_tokens", "tokens"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.join(starts, ["part", "place"]).mapInArrow(decode, f"id {kind}, start long, n_tokens long, tokens binary")


def token_files_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of all documents, from token files written and read back."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    path = scratch_path(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(docs, path, file.read())
    return (read_token_files(spark, path)
            .select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")))
