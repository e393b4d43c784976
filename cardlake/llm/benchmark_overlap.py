"""Passages that documents share with benchmark items, found by a suffix automaton.

The items' words, lower-cased and without punctuation, go into one generalised
suffix automaton. It knows every run of words of every item, so while a document's
words stream through it, its state always gives the longest run that ends at the
present word and occurs in an item. Where that run reaches a whole window of an item,
the window's words are marked.

Documents are read where they lie and never shuffled. The automaton goes to every
task, so its size is limited: a larger benchmark is cut into parts, and the documents
are read once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.session import saved

#: Consecutive words of an item that count as a copy; a shorter item counts as a whole.
WINDOW = 10
#: Words of benchmark items that one automaton holds, about (some 100 MB in each Python worker).
MOST_WORDS = 200_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


class SuffixAutomaton:
    """All word runs of ``items``, given as (id, words), and the windows that they consist of."""

    def __init__(self, items: Iterable[tuple[object, Sequence[bytes]]], window: int = WINDOW) -> None:
        self.number: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        held = [(key, [self.number.setdefault(w, len(self.number)) for w in words]) for key, words in items if words]
        for _, tokens in held:
            state = 0
            for token in tokens:
                state = self._extended(state, token)
        # A state holds at most one window: runs that end at the same places differ in length.
        self.width = [0] * len(self.steps)
        self.items: dict[int, set] = {}
        for key, tokens in held:
            width, state = min(window, len(tokens)), 0
            for i, token in enumerate(tokens):
                state = self.steps[state][token]
                while self.length[self.link[state]] >= width:
                    state = self.link[state]
                if i + 1 >= width:
                    self.width[state] = width
                    self.items.setdefault(state, set()).add(key)
        # The nearest shorter window that every occurrence of a state's runs ends with.
        self.shorter = [0] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            above = self.link[state]
            self.shorter[state] = above if self.width[above] else self.shorter[above]

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.steps) - 1

    def _extended(self, last: int, token: int) -> int:
        """The state of the run at ``last`` followed by ``token``, made if need be."""
        old = self.steps[last].get(token)
        if old is not None and self.length[old] == self.length[last] + 1:
            return old
        new = None if old is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while new is not None and at >= 0 and token not in self.steps[at]:
            self.steps[at][token] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.steps[at][token]
        if self.length[target] > self.length[at] + 1:
            # Only the shorter runs of the target end here too, so they get a state of their own.
            part = self._state(self.length[at] + 1, self.link[target], dict(self.steps[target]))
            self.link[target] = part
            while at >= 0 and self.steps[at].get(token) == target:
                self.steps[at][token] = part
                at = self.link[at]
            target = part
        if new is None:
            return target
        self.link[new] = target
        return new

    def matches(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """(first word, word after the last) of every window's occurrence in ``words``, and the ids of their items."""
        steps, link, length, width, shorter = self.steps, self.link, self.length, self.width, self.shorter
        spans, seen = [], set()
        state = size = 0
        for i, token in enumerate(map(self.number.get, words)):
            if token is None:
                state = size = 0
                continue
            following = steps[state].get(token)
            while following is None:
                state = link[state]
                size = length[state]
                following = steps[state].get(token)
            state = following
            size += 1
            found = state if 0 < width[state] <= size else shorter[state]
            if found:
                spans.append((i + 1 - width[found], i + 1))
                while found and found not in seen:
                    seen.add(found)
                    found = shorter[found]
        return spans, set().union(*(self.items[x] for x in seen))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as ``spans`` in separate ascending ones."""
    result: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if result and first <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((first, end))
    return result


def remainder(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")


def _overlap_type(id_type: T.DataType) -> T.StructType:
    span = T.StructType().add("first", T.LongType()).add("end", T.LongType())
    return (T.StructType().add("n_words", T.LongType()).add("n_hit", T.LongType()).add("spans", T.ArrayType(span))
            .add("items", T.ArrayType(id_type)).add("rest", T.StringType()))


def _marked(automaton: SuffixAutomaton, kind: T.StructType):
    """A function of (text, overlap found so far) that adds the windows of ``automaton``."""
    from pyspark.sql.pandas.types import to_arrow_type

    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def mark(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for text, old in zip(texts, before):
            text, old = text.as_py(), old.as_py()
            words = words_of(text)
            spans, items = automaton.matches(words)
            if old:
                spans += [(x["first"], x["end"]) for x in old["spans"]]
                items |= set(old["items"])
            spans = merged(spans)
            found.append({"n_words": len(words), "n_hit": sum(end - first for first, end in spans),
                          "spans": [{"first": first, "end": end} for first, end in spans], "items": sorted(items - {None}),
                          "rest": remainder(text, spans) if spans else None})
        return pa.array(found, arrow_kind)

    return mark


def _automata(items: DataFrame, id_col: str, text_col: str, window: int, most_words: int) -> Iterable[SuffixAutomaton]:
    texts = items.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    total = texts.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0]
    parts = ceil((total or 1) / most_words)
    for part in range(parts):
        own = texts.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield SuffixAutomaton(((row.id, words_of(row.text)) for row in own.toLocalIterator()), window)


def with_overlap(docs: DataFrame, items: DataFrame, id_col: str = "item_id", item_text_col: str = "text", text_col: str = "text",
                 name: str = "overlap", window: int = WINDOW, most_words: int = MOST_WORDS) -> DataFrame:
    """``docs`` with what each text shares with ``items`` in the column ``name``.

    Its fields are ``n_words``; ``n_hit``, the words inside any occurrence of a window, which is ``window``
    consecutive words of an item or a shorter item as a whole; ``spans``, the marked runs as word positions from 0;
    ``items``, the ids of the items whose windows occur, ascending; and ``rest``, the text without the marked runs
    (null if it has none). A text that is null or has no words has zeros. Items that share an id count as one; one
    without an id marks words but is not listed; one without words is passed over. Repeated documents are each
    marked. A column of ``docs`` called ``name`` is replaced.
    """
    kind = _overlap_type(items.schema[id_col].dataType)
    found: Column = F.lit(None).cast(kind)
    for i, automaton in enumerate(_automata(items, id_col, item_text_col, window, most_words)):
        if i:
            docs = saved(docs, "overlaps")
            found = F.col(name)
        docs = docs.withColumn(name, _marked(automaton, kind)(F.col(text_col).cast("string"), found))
    return docs


def without_overlap(docs: DataFrame, items: DataFrame, most_share: float = 0.5, text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages of ``items``, and without the documents that mostly consist of them.

    Marked runs leave the text. A document goes if more than ``most_share`` of its words are marked. Null texts and
    those without words stay as they are, and so do all other columns.
    """
    name = "_overlap"
    while name in docs.columns:
        name += "_"
    found = with_overlap(docs, items, text_col=text_col, name=name, window=window)
    marked = F.col(name)
    return (found.filter(marked["n_hit"] <= most_share * marked["n_words"])
            .withColumn(text_col, F.coalesce(marked["rest"], F.col(text_col))).select(*docs.columns))


def contaminated_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document stand in windows of benchmark items, and which items those are."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{table_dir}/benchmark.parquet")
    found = with_overlap(docs, items).select("doc_id", "overlap.n_words", "overlap.n_hit", "overlap.items")
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
