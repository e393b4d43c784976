"""Language-model scores from a hashed maximum-entropy model.

Frequent words (the head) each belong to a class of similar frequency; all other
words belong to a class by their ending. The model gives the class of the next word
by a softmax over features of the words before it: the last word, the last two as a
hashed pair, and the second and third last on their own (skips). A second softmax
gives a head word within its class; other words follow their counts in the corpus,
with one share for words never seen. The probabilities of all words add up to 1.

Texts are hashed once into blocks that number their distinct words. Only these
distinct words are shuffled, to be counted over the corpus and sent back. Every
task trains on its own blocks from the shared weights; the weights are averaged
after each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.language_id import fold
from cardlake.llm.words import U64, mixed, span_hashes, text_slices, word_spans
from cardlake.session import saved

HEAD, IN_CLASS, ENDINGS, PAIRS = 512, 16, 32, 2048
CLASSES = HEAD // IN_CLASS + ENDINGS
#: What a word is to the words after it: a head word, an ending, or the start of the text.
UNITS = HEAD + ENDINGS + 1
ROUNDS, BATCH, RATE = 2, 8192, 0.2
#: Bytes of a word that make its ending.
ENDING_BYTES = 3
#: Stands for the end of a text.
END = U64(1)
#: Rows that carry the weights between tasks, and tasks averaged at a time.
PIECES, FAN_IN = 16, 64

_SHAPES = {"last": (UNITS, CLASSES), "skip": (UNITS, CLASSES), "pair": (PAIRS, CLASSES), "bias": (1, CLASSES),
           "word_last": (UNITS * HEAD // IN_CLASS, IN_CLASS), "word_skip": (UNITS * HEAD // IN_CLASS, IN_CLASS),
           "word_bias": (HEAD // IN_CLASS, IN_CLASS)}
_PACKED = ("block long, ids array<{kind}>, learns array<boolean>, sizes array<int>, words binary, endings binary, "
           "seen binary, places binary")


def _packed(docs: DataFrame) -> DataFrame:
    """Blocks of (id, text, learns): distinct word hashes with endings and counts, and each token's place among them."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            words, endings, sizes = [], [], []
            for _, raw in text_slices(batch.column(1).to_pylist()):
                data, starts, ends, first = word_spans(raw)
                at = first[1:]
                own, tail = np.empty(0, U64), np.empty(0, np.uint8)
                if len(starts):
                    own = span_hashes(data, starts, ends)
                    tail = (span_hashes(data, np.maximum(starts, ends - ENDING_BYTES), ends) % U64(ENDINGS)).astype(np.uint8)
                words.append(np.insert(own, at, END))
                endings.append(np.insert(tail, at, 0))
                sizes.append(np.diff(first) + 1)
            sizes, endings = np.concatenate(sizes), np.concatenate(endings)
            distinct, sample, places = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            learns = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            seen = np.bincount(places[np.repeat(learns, sizes)], minlength=len(distinct))
            row = [(part << 32) + k, batch.column(0), learns, sizes.astype(np.int32)]
            binary = [distinct, endings[sample], seen.astype(np.uint32), places.astype(np.uint32)]
            lists = [pa.ListArray.from_arrays([0, len(x)], x if isinstance(x, pa.Array) else pa.array(x)) for x in row[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(row[:1]), *lists, *(pa.array([x.tobytes()]) for x in binary)],
                                             ["block", "ids", "learns", "sizes", "words", "endings", "seen", "places"])

    return docs.mapInArrow(pack, _PACKED.format(kind=docs.schema["id"].dataType.simpleString()))


def _array(batch: pa.RecordBatch, column: str, row: int, kind: str) -> np.ndarray:
    return np.frombuffer(batch.column(column)[row].as_buffer(), kind)


def _counted(packed: DataFrame) -> DataFrame:
    """(block, word, ending, seen, count, first): the words of each block with their count in all; first marks one row of each word."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = _array(batch, "words", i, "<i8")
                block = np.full(len(words), batch.column("block")[i].as_py())
                columns = [block, words, _array(batch, "endings", i, "u1").astype(np.int8),
                           _array(batch, "seen", i, "<u4").astype(np.int32)]
                table = pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["block", "word", "ending", "seen"])
                yield from (table.slice(k, 100_000) for k in range(0, len(words), 100_000))

    words = (packed.select("block", "words", "endings", "seen")
             .mapInArrow(spread, "block long, word long, ending byte, seen int"))
    same = Window.partitionBy("word")
    return words.select("*", F.sum("seen").over(same).alias("count"), (F.min("block").over(same) == F.col("block")).alias("first"))


def _by_block(counted: DataFrame) -> DataFrame:
    """(block, counts): the counts of a block's words in the order of their hashes, one row per block."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(block: int, held: list) -> pa.RecordBatch:
            words, counts = (np.concatenate(x) for x in zip(*held))
            counts = counts[np.argsort(words.view(U64))]
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.tobytes()])], ["block", "counts"])

        last, held = None, []
        for batch in batches:
            blocks, words, counts = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.diff(blocks)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                if a == b:
                    continue
                if held and blocks[a] != last:
                    yield row(last, held)
                    held = []
                last = int(blocks[a])
                held.append((words[a:b], counts[a:b]))
        if held:
            yield row(last, held)

    sorted_words = counted.select("block", "word", "count").repartition("block").sortWithinPartitions("block")
    return sorted_words.mapInArrow(gather, "block long, counts binary")


class Vocabulary:
    """The corpus totals that every task needs: a bounded number of head words and one total per ending."""

    def __init__(self, counted: DataFrame):
        one = counted.filter("first and count > 0")
        head = one.select("word", "count", "ending").orderBy(F.desc("count"), "word").limit(HEAD).collect()
        ends = one.groupBy("ending").agg(F.sum("count"), F.count(F.lit(1))).collect()
        self.head = np.array([r.word for r in head], np.int64)
        self.head_counts = np.array([r["count"] for r in head], np.float64)
        self.tail = np.zeros((2, ENDINGS))
        for ending, total, words in ends:
            self.tail[:, ending] = total, words
        for r in head:
            self.tail[:, r.ending] -= r["count"], 1
        self.tokens, self.words = int(self.tail[0].sum() + self.head_counts.sum()), int(self.tail[1].sum()) + len(head)
        self.order = np.argsort(self.head)

    def units(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The unit of each distinct word."""
        units = HEAD + endings.astype(np.int32)
        if len(self.head):
            at = self.order[np.minimum(np.searchsorted(self.head, words, sorter=self.order), len(self.head) - 1)]
            units = np.where(self.head[at] == words, at, units)
        return units.astype(np.int32)


def _starting_weights(known: Vocabulary) -> np.ndarray:
    """Biases that give each class and head word its share of the corpus."""
    model = MaximumEntropy(np.zeros(sum(a * b for a, b in _SHAPES.values()), np.float32))
    counts = np.zeros(HEAD)
    counts[: len(known.head_counts)] = known.head_counts
    model.word_bias[:] = np.log(counts + 1e-9 * (counts == 0)).reshape(-1, IN_CLASS).clip(-20)
    classes = np.concatenate([counts.reshape(-1, IN_CLASS).sum(axis=1), known.tail[0]])
    model.bias[:] = np.log(classes + 0.5)
    return model.flat


class MaximumEntropy:
    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in _SHAPES.items():
            size = shape[0] * shape[1]
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size

    @staticmethod
    def context(units: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """For every token: the units one, two and three before it in its text, and the hashed pair of the last two."""
        place = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = []
        for back in (1, 2, 3):
            own = np.full(len(units), UNITS - 1, np.int32)
            own[back:] = units[:-back] if len(units) > back else own[back:]
            own[place < back] = UNITS - 1
            before.append(own)
        pair = mixed(before[0].astype(U64) * U64(UNITS) + before[1].astype(U64)) % U64(PAIRS)
        return *before, pair.astype(np.int32)

    @staticmethod
    def _log_softmax(logits: np.ndarray) -> np.ndarray:
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits

    def classes(self, last, second, third, pair) -> np.ndarray:
        total = self.last[last] + self.bias
        total += self.skip[second]
        total += self.skip[third]
        total += self.pair[pair]
        return self._log_softmax(total)

    def within(self, kind, last, second, third) -> tuple[np.ndarray, tuple]:
        """Log shares of the words of class ``kind``, and the rows of weights they come from."""
        groups = HEAD // IN_CLASS
        rows = last * groups + kind, second * groups + kind, third * groups + kind
        return self._log_softmax(self.word_last[rows[0]] + self.word_skip[rows[1]] + self.word_skip[rows[2]] + self.word_bias[kind]), rows

    def log_shares(self, units: np.ndarray, context: tuple) -> np.ndarray:
        """Natural log of the probability of each token's class, and for head words of the word within it."""
        found = np.empty(len(units))
        for a in range(0, len(units), BATCH):
            own, before = units[a:a + BATCH], [x[a:a + BATCH] for x in context]
            kind = np.where(own < HEAD, own // IN_CLASS, own - HEAD + HEAD // IN_CLASS)
            total = self.classes(*before)[np.arange(len(own)), kind].astype(np.float64)
            head = np.flatnonzero(own < HEAD)
            words, _ = self.within(kind[head], *(x[head] for x in before[:3]))
            total[head] += words[np.arange(len(head)), own[head] % IN_CLASS]
            found[a:a + BATCH] = total
        return found

    def learn(self, units: np.ndarray, context: tuple, squares: MaximumEntropy) -> None:
        """One pass of Adagrad in batches; ``squares`` sums the squared gradients."""

        def update(name: str, rows: np.ndarray, error: np.ndarray) -> None:
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            slope, rows = np.add.reduceat(error[order], first), rows[first]
            getattr(squares, name)[rows] += slope**2
            getattr(self, name)[rows] -= RATE * slope / np.sqrt(getattr(squares, name)[rows] + 1)

        for a in range(0, len(units), BATCH):
            own, before = units[a:a + BATCH], [x[a:a + BATCH] for x in context]
            kind = np.where(own < HEAD, own // IN_CLASS, own - HEAD + HEAD // IN_CLASS)
            error = np.exp(self.classes(*before))
            error[np.arange(len(own)), kind] -= 1
            for name, rows in zip(("last", "skip", "skip", "pair", "bias"), (*before, np.zeros_like(own))):
                update(name, rows, error)
            head = np.flatnonzero(own < HEAD)
            if len(head):
                words, rows = self.within(kind[head], *(x[head] for x in before[:3]))
                error = np.exp(words)
                error[np.arange(len(head)), own[head] % IN_CLASS] -= 1
                for name, at in zip(("word_last", "word_skip", "word_skip", "word_bias"), (*rows, kind[head])):
                    update(name, at, error)


def _trained(packed: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights after each task has learnt from its blocks, averaged by tokens after every round."""
    spark = packed.sparkSession
    flat = _starting_weights(known)
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(flat)

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, total = MaximumEntropy(shared.value.copy()), 0
            squares = MaximumEntropy(np.zeros_like(model.flat))
            for batch in batches:
                for i in range(batch.num_rows):
                    sizes = batch.column("sizes")[i].values.to_numpy()
                    own = batch.column("learns")[i].values.to_numpy(zero_copy_only=False)
                    own = own & (np.arange(len(own)) % ROUNDS == turn)
                    units = known.units(_array(batch, "words", i, "<i8"), _array(batch, "endings", i, "u1"))
                    units = units[_array(batch, "places", i, "<u4")[np.repeat(own, sizes)]]
                    if len(units):
                        model.learn(units, model.context(units, sizes[own]), squares)
                        total += len(units)
            if total:
                pieces = np.array_split(model.flat * np.float32(total), PIECES)
                part = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(PIECES)), pa.array([part] * PIECES), pa.array([float(total)] * PIECES),
                     pa.array([x.tobytes() for x in pieces])], ["piece", "part", "tokens", "weights"])

        def add(key, rows):
            total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in rows["weights"])
            return rows.head(1).assign(part=rows["part"].min() // FAN_IN, tokens=rows["tokens"].sum(),
                                       weights=[total.astype(np.float32).tobytes()])

        schema = "piece long, part long, tokens double, weights binary"
        found = packed.select("learns", "sizes", "words", "endings", "places").mapInArrow(learn, schema)
        tasks = packed.rdd.getNumPartitions()
        while True:
            found = found.groupBy("piece", F.floor(F.col("part") / FAN_IN).alias("_group")).applyInPandas(add, schema)
            tasks = -(-tasks // FAN_IN)
            if tasks <= 1:
                break
        rows = found.orderBy("piece").collect()
        if rows:
            flat = np.concatenate([np.frombuffer(r.weights, np.float32) / np.float32(r.tokens) for r in rows])
    return flat


def language_model_scores(docs: DataFrame, learns: str = "learns", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, learns, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows that the boolean column ``learns`` marks (null: not). Tokens are the
    lower-cased words of the whole text and one end, so an empty or null text has one. ``score`` is the
    log10 probability of the text, ``base_score`` that by single word counts alone, and ``n_known`` the
    number of tokens seen in learning. Repeated rows count each; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.coalesce(F.col(learns), F.lit(False)).alias("learns"))
    packed = saved(_packed(source), "word-blocks")
    counted = saved(_counted(packed), "word-counts")
    known = Vocabulary(counted)
    weights = packed.sparkSession.sparkContext.broadcast(_trained(packed, known))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaximumEntropy(weights.value)
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch.column("sizes")[i].values.to_numpy()
                words, endings = _array(batch, "words", i, "<i8"), _array(batch, "endings", i, "u1")
                counts, places = _array(batch, "counts", i, "<i8"), _array(batch, "places", i, "<u4")
                units = known.units(words, endings)
                base = np.log10((counts + 0.5) / (known.tokens + 0.5 * (known.words + 1)))
                own = np.log((counts + 0.5) / (known.tail[0] + 0.5 * (known.tail[1] + 1))[endings])
                own[units < HEAD] = 0
                units = units[places]
                total = model.log_shares(units, model.context(units, sizes)) + own[places]
                first = np.cumsum(sizes) - sizes
                columns = [batch.column("ids")[i].values, batch.column("learns")[i].values, sizes.astype(np.int64),
                           np.add.reduceat((counts > 0)[places].astype(np.int64), first),
                           np.full(len(sizes), known.tokens), np.add.reduceat(base[places], first),
                           np.add.reduceat(total, first) / np.log(10)]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    names = ["id", "learns", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = source.schema["id"].dataType.simpleString()
    return packed.drop("seen").join(_by_block(counted), "block").mapInArrow(
        score, f"id {kind}, learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of all documents; one fold of five is held out from learning."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    scores = language_model_scores(docs.select("doc_id", "text", (~held_out).alias("learns")))
    return scores.select(F.col("id").alias("doc_id"), (~F.col("learns")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
