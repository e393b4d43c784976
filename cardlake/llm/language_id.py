"""Language identification by a byte-level convolutional network in numpy.

Texts are read in windows of a fixed number of bytes. Filters of several widths slide
over a window; as the input is single bytes, a filter is one weight per place and
byte value. Each filter keeps its strongest response in the window, and a softmax
over these gives the window's languages. A document's windows are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
#: Labelled documents per language that the network learns from at most, and windows of each.
PER_LANGUAGE, WINDOWS = 1500, 4
#: Equal parts in which a language's documents are drawn. Spark leaves out all but the first rows of a part
#: before the shuffle as long as these are at most 1000, so that a frequent language fills no task.
DRAWS = 3
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def windows(raw: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The windows of non-empty texts as rows, the last of each filled with spaces; and each text's first window."""
    counts = [-(-len(x) // WINDOW) for x in raw]
    data = b"".join(x.ljust(n * WINDOW) for x, n in zip(raw, counts))
    return _LOWER[np.frombuffer(data, np.uint8).reshape(-1, WINDOW)], np.cumsum([0, *counts])[:-1]


class ByteNetwork:
    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)
        self.pairs: list[list[np.ndarray]] = []

    def _responses(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Per width: the response of each filter at each place of each window."""
        pair = data[:, :-1].astype(np.int32) * 256 + data[:, 1:]
        for width, own in zip(WIDTHS, self.pairs):
            n = WINDOW - width + 1
            total = own[0].take(pair[:, :n], axis=0)
            for k, table in enumerate(own[1:], 1):
                total += table.take(pair[:, 2 * k:2 * k + n] if len(table) > 256 else data[:, 2 * k:2 * k + n], axis=0)
            yield total

    def _prepare(self) -> None:
        """Sum the weights of adjacent places, so that one lookup serves two bytes."""
        self.pairs = [[(own[k][:, None] + own[k + 1][None]).reshape(-1, FILTERS) if k + 1 < len(own) else own[k]
                       for k in range(0, len(own), 2)] for own in self.filters]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.out + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_shares(self, data: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        found = [np.concatenate([x.max(axis=1) for x in self._responses(data[i:i + 64])], axis=1)
                 for i in range(0, len(data), 64)]
        return self._softmax(np.concatenate(found))

    def fit(self, data: np.ndarray, target: np.ndarray, passes: int = 4, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross entropy; a filter learns from the place of its strongest response."""
        rng = np.random.default_rng(len(data))
        weights = [*self.filters, self.out, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(data))
            for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
                self._prepare()
                own = data[rows]
                responses = list(self._responses(own))
                places = [x.argmax(axis=1) for x in responses]
                pooled = np.concatenate([x.max(axis=1) for x in responses], axis=1)
                error = np.exp(self._softmax(pooled))
                error[np.arange(len(rows)), target[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (pooled > 0)
                gradients = []
                for k, (width, place) in enumerate(zip(WIDTHS, places)):
                    gradient = np.zeros_like(self.filters[k])
                    for offset in range(width):
                        byte = np.take_along_axis(own, place + offset, axis=1)
                        np.add.at(gradient[offset], (byte, np.arange(FILTERS)), back[:, k * FILTERS:(k + 1) * FILTERS])
                    gradients.append(gradient)
                gradients += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                step += 1
                for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self._prepare()


def fit_language_network(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id",
                         text_col: str = "text") -> ByteNetwork | None:
    """A network for the languages of ``lang_col``, from a seeded sample of at most PER_LANGUAGE documents of each.

    Rows without a language or a text are passed over; None if no row is left.
    """
    text = F.col(text_col).cast("string")
    # Windows from all over the text, cut before anything is shuffled.
    spread = [F.substring(text, (F.length(text) * i / WINDOWS).cast("int") + 1, F.lit(WINDOW)) for i in range(WINDOWS)]
    draw = F.xxhash64(id_col)
    rows = docs.filter(F.col(lang_col).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang_col).alias("lang"), draw.alias("_draw"), F.pmod(draw, F.lit(DRAWS)).alias("_part"),
        F.array_distinct(F.array(*spread)).alias("_windows"))
    order = Window.partitionBy("lang", "_part").orderBy("_draw")
    picked = rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= PER_LANGUAGE // DRAWS)
    sample = picked.select("lang", F.explode("_windows").alias("part")).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "part"])
    labels = sorted(sample["lang"].unique())
    data, first = windows([x.encode("utf-8", "replace") or b" " for x in sample["part"]])
    network = ByteNetwork(labels)
    network.fit(data[first], np.searchsorted(labels, sample["lang"].to_numpy(str)))
    return network


def with_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", label: str = "lang_pred",
                  score: str = "lang_score") -> DataFrame:
    """``docs`` with the language of each whole text in ``label`` and its probability in ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a network.
    """
    result = "struct<label: string, score: double>"

    @F.pandas_udf(result)
    def predict(texts):
        import pandas as pd

        labels, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        own = np.flatnonzero(texts.notna()) if network else []
        for part in np.array_split(own, 1 + len(own) // 500):
            if len(part):
                data, first = windows([texts.iloc[i].encode("utf-8", "replace") for i in part])
                found = np.add.reduceat(network.log_shares(data), first) / np.diff([*first, len(data)])[:, None]
                shares = np.exp(found - found.max(axis=1, keepdims=True))
                best = found.argmax(axis=1)
                labels[part] = np.array(network.labels, object)[best]
                scores[part] = 1 / shares.sum(axis=1)
        return pd.DataFrame({"label": labels, "score": scores})

    text = F.col(text_col).cast("string")
    found = docs.withColumn("_language", predict(F.when(text.rlike(r"\p{L}"), text)))
    return found.withColumns({label: F.col("_language.label"), score: F.col("_language.score")}).drop("_language")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The predicted language of every document; one fold of four is held out."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    network = fit_language_network(docs.filter(~held_out))
    return (with_language(docs.select("doc_id", "text"), network, score="score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
