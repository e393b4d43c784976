import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlake.llm import merge_replay, token_files
from cardlake.llm.range_coder import FrequencyTable

# Made up for the test: white space, scripts and bytes that tokenizers split in unusual ways.
ODD = ["", None, " ", "  a", "a  b \n c ", "a" * 9, "don't we'll \x1c y", "日本語 １２３", "\0\0 \0", "é é", "🙂🙂 🙂",
       "\x85 a", "a  b", "<|endoftext|> x", "long words " * 20_000,
       "Été9.\nNext, (it's) 12;\n\nb \n c\t ǀµß"]
SCHEMA = "doc_id long, text string, ids string, decoded string, part string"


def documents(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab \n'st1.é　") for _ in range(80)) for _ in range(300)]
    rows = [(i * 7 % 1000, t, "x", "x", "x") for i, t in enumerate(texts)] + [(None, "none", "x", "x", "x")]
    return rows + [rows[5]], spark.createDataFrame(rows + [rows[5]], SCHEMA)


def test_merge_replay_matches_tiktoken(spark):
    rows, docs = documents(spark)
    ranks = merge_replay.read_rank_file()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    own = tiktoken.Encoding("own", pat_str=merge_replay.PATTERN, mergeable_ranks=table, special_tokens={})
    coded = merge_replay.with_decoded_text(merge_replay.with_token_ids(docs, ranks), ranks)
    key = lambda row: str(row)
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in coded.collect()), key=key) == sorted(
        ((i, own.encode_ordinary(t or ""), t or "") for i, t, *_ in rows), key=key)
    at_once = merge_replay.with_token_ids(docs, ranks, decoded_col="decoded")
    assert at_once.schema == coded.schema and sorted(map(key, at_once.collect())) == sorted(map(key, coded.collect()))
    assert merge_replay.with_token_ids(docs.limit(0), ranks).collect() == []
    unknown = spark.createDataFrame([([10**6],), (None,)], "ids array<int>")
    assert merge_replay.with_decoded_text(unknown.filter("ids is null"), ranks).first().decoded is None
    with pytest.raises(Exception, match="not in the vocabulary"):
        merge_replay.with_decoded_text(unknown, ranks).collect()


def test_a_worker_holds_the_ids_of_a_few_megabytes_of_text():
    texts = [None, "", *(f"{i} words " * 100_000 for i in range(9)), "last"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    empty = batch.slice(0, 0)
    ranks = merge_replay.read_rank_file()
    found = list(merge_replay._decoded(merge_replay._encoded([batch, empty], ranks, "ids"), ranks, 1, "decoded"))
    rows = [row for part in found for row in part.to_pylist()]
    assert [(r["doc_id"], r["decoded"]) for r in rows] == [(i, t or "") for i, t in enumerate(texts)]
    most = merge_replay.SLICE_BYTES + max(len(t or "") for t in texts)
    assert max(sum(len(x) for x in part.column("decoded").to_pylist()) for part in found) <= most < sum(len(t or "") for t in texts)


def test_token_files_keep_order_starts_and_ids(spark, tmp_path):
    rows, docs = documents(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    token_files.write_token_files(docs, f"{tmp_path}/all", content)
    own = Tokenizer.from_str(content)
    own.encode_special_tokens = True
    found = token_files.read_token_files(spark, f"{tmp_path}/all").orderBy("start").collect()
    ids = [r.id for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == len(rows)
    start, texts = 0, {i: t for i, t, *_ in rows}
    for r in found:
        want = own.encode(texts[r.id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", content)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("n", [1, 1024, 64 * 1024, 64 * 1024 + 1, 150_001])
def test_range_coder_round_trip_and_size(n):
    values = np.random.default_rng(n).zipf(1.3, n) % 50_000
    symbols, counts = np.unique(values, return_counts=True)
    table = FrequencyTable(symbols, counts)
    words, states, offsets = table.encode(values)
    assert (table.decode(words, states, offsets, n) == values).all()
    entropy = -(counts * np.log2(counts / n)).sum() / 8
    assert words.nbytes < 1.1 * entropy + 4 * 1024
