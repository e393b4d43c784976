import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardlake.llm import near_duplicates as nd
from cardlake.llm.words import word_hashes
from cardlake.session import rows_per_batch

SCHEMA = "doc_id long, text string"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    k = min(width, len(words))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()


def brute_force(rows, width, percent=80):
    sets = [(i, shingles(t, width)) for i, t in rows]
    label = {i: i for i, _ in rows}
    changed = True
    links = [(i, j) for x, (i, a) in enumerate(sets) for j, b in sets[:x]
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            if label[i] != low or label[j] != low:
                label[i] = label[j] = low
                changed = True
    return {(i, len(s), label[i], i == label[i]) for i, s in sets}


def corpus(seed, groups, copies, edits):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(groups):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(edits + 1)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_matches_all_pairs(spark):
    rows = corpus(1, 12, 12, 8)
    odd = ["", None, " \t\n", "one", "ONE", "one two", "One\ttwo ", "a\x85b c", "é É", "x y " * 9000, "x y " * 9000]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    for width in (2, 5):
        out = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width)
        assert set(map(tuple, out.collect())) == brute_force(rows, width)


def test_empty_table_repeated_rows_and_clashing_names(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(3, "a b c"), (3, "a b c"), (1, "A b c"), (None, "a b c"), (None, "q r s"), (8, "z")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("id", "node", "band", "n_shingles")})
    out = nd.near_duplicates(docs, width=2)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(3, 2, 1, False), (3, 2, 1, False), (1, 2, 1, True), (None, 2, 1, False), (None, 2, None, False),
         (8, 1, 8, True)], key=str)


def test_registers_estimate_similarity():
    rng = np.random.default_rng(2)
    for n in (12, 90, 4000):
        found = []
        for _ in range(60):
            common, a, b = (rng.integers(0, 1 << 63, k, dtype=np.uint64) * np.uint64(2) for k in (n, n // 8, n // 8))
            pair = [nd.registers(np.concatenate([common, x])) for x in (a, b)]
            size = np.array([n + n // 8])
            found.append(nd.estimated_similarity(pair[0][None], pair[1][None], size, size)[0])
        assert abs(np.mean(found) - n / (n + 2 * (n // 8))) < 0.02


def test_words_hash_alike_wherever_they_stand():
    words, first = word_hashes([b"The cat", b"", b"  cat\x0bTHE\r\n", b"thecat"])
    assert first.tolist() == [0, 2, 2, 4, 5]
    assert words[0] == words[3] and words[1] == words[2] and len(set(words.tolist())) == 3


def test_wide_rows_reach_python_few_at_a_time(spark):
    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches)

    seen = spark.range(0, 50, 1, 1).mapInArrow(sizes, "n long")
    with rows_per_batch(spark, 8):
        assert max(r.n for r in seen.collect()) == 8
    assert [r.n for r in spark.range(0, 50, 1, 1).mapInArrow(sizes, "n long").collect()] == [50]
