"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon comes from the labelled texts: words, and beginnings of words, that occur
far more often in toxic texts than in others. Features are the density and number
of lexicon words, how often one stands near a word of the second person, lexicon
words written with digits or signs for letters, capitals, and punctuation. Shallow
trees on binned features learn the label, and isotonic regression on rows that the
trees did not see turns their sums into probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.language_id import fold
from cardlake.llm.words import _CODES, U64, span_hashes, text_slices, word_spans

#: Labelled documents that the model learns from at most.
SAMPLE = 8_000
#: Bytes of a word's beginning that the lexicon may hold instead of the word.
BEGINNINGS = (4, 5, 6)
#: How many times more frequent in toxic texts a lexicon word is, and in how many of them at least.
RATIO, LEAST = 20.0, 5
#: Parts of the sample, each left out of one lexicon.
PARTS = 5
#: Words between which a lexicon word counts as near one of the second person.
NEAR = 5
FEATURES = 9
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tuyo usted ustedes"
#: Digits and signs that stand for letters.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_BREAK = np.ones(256, bool)
_BREAK[[*range(65, 91), *range(97, 123), *range(128, 256), *(ord(c) for c in SIGNS if c != "!")]] = False
_SPELLED = _CODES.copy()
for _sign, _letter in SIGNS.items():
    _SPELLED[ord(_sign)] = _CODES[ord(_letter)]


def _inside(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _words(raw: Sequence[bytes]) -> tuple:
    """Of a slice of texts: bytes, each text's first word, and hashes of the words, their respelling and beginnings."""
    data, starts, ends, first = word_spans(raw, _BREAK)
    if not len(starts):
        return data, first, [np.empty(0, U64)] * (2 + len(BEGINNINGS))
    hashes = [span_hashes(data, starts, ends), span_hashes(data, starts, ends, _SPELLED)]
    hashes += [np.where(ends - starts >= n, span_hashes(data, starts, np.minimum(starts + n, ends)), U64(0)) for n in BEGINNINGS]
    return data, first, hashes


_YOU = np.sort(_words([SECOND_PERSON.encode()])[2][0])


def learned_lexicons(texts: Sequence[str], toxic: np.ndarray, part: np.ndarray) -> list[list[np.ndarray]]:
    """For each part of the texts the lexicon of the other parts, and last that of all.

    A lexicon has sorted hashes of toxic words and, for each length of BEGINNINGS, of toxic beginnings.
    """
    kinds = [[] for _ in range(1 + len(BEGINNINGS))]
    for _, raw in text_slices(texts):
        _, first, (words, _, *beginnings) = _words(raw)
        for kind, own in zip(kinds, (words, *beginnings)):
            kind += [np.unique(own[a:b]) for a, b in zip(first[:-1], first[1:])]
    parts = int(part.max()) + 1
    group = 2 * part + toxic
    n = np.bincount(group, minlength=2 * parts).reshape(parts, 2)
    lexicons = [[] for _ in range(parts + 1)]
    for kind in kinds:
        found, place = np.unique(np.concatenate(kind), return_inverse=True)
        groups = np.repeat(group, [len(x) for x in kind])
        seen = np.bincount(groups * len(found) + place, minlength=2 * parts * len(found)).reshape(parts, 2, -1)
        for k, lexicon in enumerate(lexicons):
            others = np.arange(parts) != k
            size, own = n[others].sum(axis=0), seen[others].sum(axis=0)
            share = (own + 0.5) / (size[:, None] + 1)
            least = min(LEAST, max(2, size[1] // 8))
            lexicon.append(found[(own[1] >= least) & (share[1] >= RATIO * share[0]) & (found != 0)])
    return lexicons


def features(texts: Sequence[str | None], lexicon: list[np.ndarray]) -> np.ndarray:
    """One row of dense features per text; a null or empty text has zeros."""
    rows = []
    for _, raw in text_slices(texts):
        data, first, (words, spelled, *beginnings) = _words(raw)
        n = len(raw)
        text_of_word = np.repeat(np.arange(n), np.diff(first))
        per_text = lambda marked: np.bincount(text_of_word[marked], minlength=n)
        word = _inside(words, lexicon[0])
        stem = np.zeros(len(words), bool)
        for own, known in zip(beginnings, lexicon[1:]):
            stem |= _inside(own, known)
        disguised = _inside(spelled, lexicon[0]) & ~word
        hit = word | stem | disguised
        near = np.zeros(len(words), bool)
        you = np.flatnonzero(_inside(words, _YOU))
        for step in range(-NEAR, NEAR + 1):
            at = you + step
            at, own = at[(at >= 0) & (at < len(words))], you[(at >= 0) & (at < len(words))]
            near[at[text_of_word[at] == text_of_word[own]]] = True
        offsets = np.cumsum([1, *(len(x) + 1 for x in raw)])[:-1]
        per_byte = lambda marked: np.add.reduceat(marked.astype(np.int64), offsets)
        upper, loud = per_byte((data >= 65) & (data <= 90)), per_byte((data == 33) | (data == 63))
        signs = per_byte((data > 32) & (data < 48))
        size, total = np.maximum([len(x) for x in raw], 1), np.maximum(np.diff(first), 1)
        rows.append(np.stack([
            per_text(hit) / total, np.log1p(per_text(hit)), per_text(word) / total, np.log1p(per_text(stem)),
            per_text(hit & near) / total, per_text(disguised) / total, upper / size, loud / size, signs / size], axis=1))
    return np.concatenate(rows) if rows else np.empty((0, FEATURES))


class BoostedTrees:
    """Logistic boosting of trees of fixed depth over binned features, with isotonic calibration."""

    DEPTH, TREES, BINS, RATE = 3, 40, 32, 0.3

    def fit(self, rows: np.ndarray, label: np.ndarray) -> None:
        self.edges = [np.unique(np.quantile(x, np.linspace(0, 1, self.BINS + 1)[1:-1])) for x in rows.T]
        binned = self._binned(rows)
        self.start = np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5))
        total, self.trees = np.full(len(rows), self.start), []
        for _ in range(self.TREES):
            share = 1 / (1 + np.exp(-total))
            tree = self._tree(binned, label - share, share * (1 - share))
            self.trees.append(tree)
            total += self._values(binned, tree)

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "left") for e, x in zip(self.edges, rows.T)])

    def _tree(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple:
        """Per level and node the feature and the last bin that goes left; and the leaves' values."""
        node, levels = np.zeros(binned.shape[1], np.int64), []
        for depth in range(self.DEPTH):
            size = (1 << depth) * self.BINS
            gains = []
            for own in binned:
                at = node * self.BINS + own
                left = [np.bincount(at, w, size).reshape(-1, self.BINS).cumsum(axis=1) for w in (slope, curve)]
                right = [x[:, -1:] - x for x in left]
                gains.append(left[0]**2 / (left[1] + 1) + right[0]**2 / (right[1] + 1))
            best = np.stack(gains, axis=1).reshape(1 << depth, -1).argmax(axis=1)
            levels.append((best // self.BINS, best % self.BINS))
            node = self._down(binned, node, levels[-1])
        sums = [np.bincount(node, w, 1 << self.DEPTH) for w in (slope, curve)]
        return levels, self.RATE * sums[0] / (sums[1] + 1)

    @staticmethod
    def _down(binned: np.ndarray, node: np.ndarray, level: tuple) -> np.ndarray:
        return 2 * node + (binned[level[0][node], np.arange(len(node))] > level[1][node])

    def _values(self, binned: np.ndarray, tree: tuple) -> np.ndarray:
        node = np.zeros(binned.shape[1], np.int64)
        for level in tree[0]:
            node = self._down(binned, node, level)
        return tree[1][node]

    def sums(self, rows: np.ndarray) -> np.ndarray:
        binned = self._binned(rows)
        return self.start + sum(self._values(binned, tree) for tree in self.trees)

    def calibrate(self, rows: np.ndarray, label: np.ndarray) -> None:
        """Isotonic regression: neighbouring groups merge until their rates rise with the sum."""
        sums, place = np.unique(self.sums(rows), return_inverse=True)
        groups: list[list[float]] = []
        for top, hits, n in zip(sums, np.bincount(place, label), np.bincount(place)):
            groups.append([top, hits, n])
            while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
                top, hits, n = groups.pop()
                groups[-1] = [top, groups[-1][1] + hits, groups[-1][2] + n]
        found = np.array(groups)
        self.tops, self.rates = found[:, 0], (found[:, 1] + 0.25) / (found[:, 2] + 0.5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.sums(rows), self.tops, self.rates)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                    text_col: str = "text") -> DataFrame:
    """``docs`` (id, text) with their label, of about SAMPLE labelled ids drawn by a hash; of all, if there are fewer.

    The ids are drawn before any text is read, so that texts are neither shuffled nor sent beyond the sample.
    Labels without an id or value are passed over; those of an id that several rows have go to each.
    """
    known = labels.select(id_col, label_col).filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    steps = 1 << 40
    drawn = known.filter(F.pmod(F.xxhash64(id_col), F.lit(steps)) < steps * SAMPLE // max(known.count(), 1))
    return docs.select(id_col, text_col).join(F.broadcast(drawn), id_col)


def fit_toxicity(labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[list[np.ndarray], BoostedTrees] | None:
    """(lexicon, trees) from a seeded sample of at most SAMPLE labelled rows; None without any.

    Rows without a text or label are passed over, and equal texts count once. While fitting, each text
    gets its features by a lexicon that did not see it; two thirds of the rows then give the trees and the
    rest their calibration.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    sample = (rows.select(F.xxhash64(id_col).alias("draw"), F.col(text_col).cast("string").alias("text"),
                          (F.col(label_col) > 0).cast("int").alias("label"))
              .orderBy("draw", "text").limit(SAMPLE).toPandas().drop_duplicates("text"))
    if sample.empty:
        return None
    # Both labels take part in each part.
    sample = sample.sort_values(["label", "draw"], kind="stable").reset_index(drop=True)
    part, label, texts = sample.index.to_numpy() % PARTS, sample["label"].to_numpy(), sample["text"].to_numpy(object)
    *own, lexicon = learned_lexicons(texts, label, part)
    rows = np.empty((len(texts), FEATURES))
    for k, other in enumerate(own):
        rows[part == k] = features(texts[part == k], other)
    checking = sample.index.to_numpy() // PARTS % 3 == 2
    learning = ~checking
    if not checking.any():
        checking = learning
    trees = BoostedTrees()
    trees.fit(rows[learning], label[learning])
    trees.calibrate(rows[checking], label[checking])
    return lexicon, trees


def with_toxicity(docs: DataFrame, model: tuple | None, text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic in ``score``; 0 without a model."""

    @F.pandas_udf("double")
    def predict(texts):
        import pandas as pd

        lexicon, trees = model
        return pd.Series(trees.score(features(texts.tolist(), lexicon)))

    return docs.withColumn(score, predict(F.col(text_col).cast("string")) if model else F.lit(0.0))


def document_toxicity_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """The toxicity score of every document; one fold of three is held out."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_toxicity(labelled_sample(docs, labels.filter(~held_out)))
    return (with_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
