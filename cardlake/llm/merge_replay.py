"""Byte-level BPE by replaying merges over all distinct words at once.

The words of a batch lie in one array of symbols, linked to their neighbours. An
inverted index holds, for each token, the places where two adjacent symbols form
it. Tokens are taken by rank; each merges all its places together and looks up
only the pairs that this changes. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.pieces import PieceEncoder, id_lists

#: How the rank files' vocabularies split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = np.int32(2**31 - 1)
#: Bytes of text whose ids are handed on at a time; a longer text makes a slice of its own.
SLICE_BYTES = 4_000_000


class MergeReplay:
    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.words = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        joins = {(ranks[t[:k]] << 32) + ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[p] for p in self.pairs.tolist()], np.int32)
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.encoder = PieceEncoder(self.pieces)

    def _token(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or NEVER."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.joined[at], NEVER)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, four bytes each."""
        data = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])
        symbols = self.byte_ids[data]
        symbols[ends] = -1  # between words
        after = np.arange(1, len(data) + 1, dtype=np.int32)
        before = after - 2
        forms = np.append(self._token(symbols[:-1], symbols[1:]), NEVER)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[forms[at] != NEVER]
            at = at[np.argsort(forms[at], kind="stable")]
            cuts = np.flatnonzero(np.diff(forms[at])) + 1
            for token, own in zip(forms[at[np.append(0, cuts)]].tolist() if len(at) else (), np.split(at, cuts)):
                if token not in places:
                    places[token] = []
                    heapq.heappush(waiting, token)
                places[token].append(own)

        index(np.arange(len(data)))
        while waiting:
            token = heapq.heappop(waiting)
            at = np.unique(np.concatenate(places.pop(token)))
            at = at[forms[at] == token]
            if len(at) > 1:  # of places that overlap, every second one counts from the left
                order = np.arange(len(at))
                run = np.append(True, after[at[:-1]] != at[1:])
                at = at[(order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0]
            right = after[at]
            symbols[at], symbols[right] = token, -2
            forms[right] = NEVER
            after[at] = after[right]
            before[after[at]] = at
            touched = np.concatenate([at, before[at]])
            forms[touched] = self._token(symbols[touched], symbols[after[touched]])
            index(touched)
        kept = np.flatnonzero(symbols >= 0)
        cuts = (4 * np.searchsorted(kept, ends)).tolist()
        ids = symbols[kept].astype("<i4").tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def pieces(self, pieces: list[str]) -> list[bytes]:
        split = list(map(self.words.findall, pieces))
        distinct = list(set(chain.from_iterable(split)))
        ids = dict(zip(distinct, self.merged([w.encode("utf-8", "replace") for w in distinct])))
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def text_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.sizes) or not self.sizes[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=1)
def _replay(rank_file: bytes) -> MergeReplay:
    return MergeReplay(rank_file)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about SLICE_BYTES of its last column, the texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy().astype(np.int64)
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def _encoded(batches: Iterable[pa.RecordBatch], rank_file: bytes, ids_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of the batches with the ids of their last column, the texts, in that column's place.

    Ids take more room than their text, so those of one slice are handed on before the next are joined.
    """
    encoder = _replay(rank_file).encoder
    for batch in batches:
        encoded = encoder.texts(batch.column(batch.num_columns - 1).to_pylist())
        for part in _slices(batch):
            ids = id_lists(list(islice(encoded, part.num_rows)), "<i4")
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*part.schema.names[:-1], ids_col])


def _decoded(batches: Iterable[pa.RecordBatch], rank_file: bytes, at: int, to: str) -> Iterator[pa.RecordBatch]:
    """Each batch with the texts of the ids in column ``at`` as a further column."""
    replay = _replay(rank_file)
    for batch in batches:
        texts = [None if not own.is_valid else replay.text_bytes(own.values.to_numpy()).tobytes().decode("utf-8", "replace")
                 for own in batch.column(at)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])


def with_token_ids(docs: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "ids",
                   decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` as an array in ``ids_col``, which replaces a column of that name.

    ``rank_file`` is the content of a vocabulary's rank file. Every whole text is encoded without
    special tokens; an empty or null text has no ids. With ``decoded_col``, the text decoded from
    the ids stands in that column, which replaces one of that name too; it takes no second Python process.
    """
    replaced = {c.lower() for c in (ids_col, decoded_col) if c}
    others = [c for c in docs.columns if c.lower() not in replaced]
    source = docs.select(*others, F.col(text_col).cast("string").alias("_encoded"))
    kept = [*source.schema.fields[:-1], T.StructField(ids_col, T.ArrayType(T.IntegerType()))]
    if decoded_col is None:
        return source.mapInArrow(lambda batches: _encoded(batches, rank_file, ids_col), T.StructType(kept))
    return source.mapInArrow(lambda batches: _decoded(_encoded(batches, rank_file, ids_col), rank_file, len(others), decoded_col),
                             T.StructType([*kept, T.StructField(decoded_col, T.StringType())]))


def with_decoded_text(docs: DataFrame, rank_file: bytes, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids_col`` stands for in ``to``, which replaces a column of that name.

    Null ids give null; an id outside the vocabulary fails.
    """
    others = [c for c in docs.columns if c.lower() != to.lower()]
    at = others.index(ids_col)
    source = docs.select(*others)
    return source.mapInArrow(lambda batches: _decoded(batches, rank_file, at, to),
                             T.StructType([*source.schema, T.StructField(to, T.StringType())]))


def read_rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each document's ids and of the text decoded from them."""
    ranks = read_rank_file()
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    coded = with_token_ids(docs, ranks, decoded_col="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
