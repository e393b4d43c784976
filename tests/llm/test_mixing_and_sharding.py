import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from cardlake.llm.mixing import mixed, repeated
from cardlake.llm.sharding import sharded

SCHEMA = "doc_id long, text string, source string"


def water_filled(sizes, weights, most):
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if s not in capped]
        rest = total - sum(most * sizes[s] for s in capped)
        share = {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return share | {s: most * sizes[s] for s in capped}
        capped |= above


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(60)), rng.choice(["b", "a", "é", "Z", None, "a"]))
            for i in range(600)] + [(700, "x\t y\x0b", "tiny"), (701, None, "a"), (702, "", "none"), (703, "q", None)]
    out = mixed(spark.createDataFrame(rows, SCHEMA).withColumn("target", F.lit(1)), (5, 2, 1)).collect()
    by_id = {i: (len((t or "").encode().split()), s) for i, t, s in rows}
    sizes = Counter()
    for n, s in by_id.values():
        sizes[s] += n
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = water_filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}, 3)
    taken = Counter()
    for r in out:
        n, s = by_id[r.id]
        assert (r.size, r.source_size) == (n, sizes[s]) and abs(r.target - want[s]) < 1e-6 and 0 <= r.taken <= 3 * n
        taken[s] += r.taken
    assert len(out) == len(rows) and all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_mix_repeats_documents_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c " * 50, "y"), (None, "d", "x"), (3, None, None)], SCHEMA)
    found = Counter(r.doc_id for r in repeated(docs, mixed(docs, (1,))).collect())
    assert found[1] == 3 and found[None] == 3 and found[3] == 0
    assert mixed(docs.limit(0), (5, 2, 1)).collect() == []


def test_documents_without_ids_are_mixed_by_source(spark):
    docs = spark.createDataFrame([(None, " ".join([f"{s}{i}"] * 10), s) for s in "abc" for i in range(60)], SCHEMA)
    words = Counter()
    for r in corpus_pipeline.mixed_by_source(spark, docs, "").collect():
        words[r.source] += 10
    assert all(abs(words[s] - 1800 * share / 8) <= 5 for s, share in zip("abc", (5, 2, 1)))


def shards_of(spark, texts, n):
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], SCHEMA).withColumn("shard", F.lit(9))
    out = sharded(docs, n).collect()
    counts, slots = Counter(r.shard for r in out), defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        assert 0 <= r.shard < n and r.law == "rows" and r.grown_shard is None
    assert len(out) == len(texts)
    sizes = [counts[s] for s in range(n)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    return out


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(300)] + [f"pair {i // 3}" for i in range(300)] + ["hot"] * 300 + ["", None, None]
    texts = list(enumerate(texts))
    out = shards_of(spark, texts, 8)
    by_text, given = defaultdict(set), dict(texts)
    for r in out:
        raw = (given[r.id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        by_text[given[r.id]].add(r.shard)
    assert sum(len(s) > 1 for t, s in by_text.items() if t and t.startswith("pair")) <= 8
    assert len(by_text["hot"]) <= 5


def test_shards_of_few_repeated_or_no_rows(spark):
    shards_of(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)], 7)
    assert sharded(spark.createDataFrame([], SCHEMA), 3).collect() == []


def test_moves_go_on_until_groups_are_together(spark):
    rng, texts = random.Random(5), [f"single {i}" for i in range(400)]
    while len(texts) < 4000:
        texts += [f"group {len(texts)}"] * rng.randrange(2, 11)
    texts, by_text = dict(enumerate(texts)), defaultdict(set)
    for r in shards_of(spark, texts.items(), 40):
        by_text[texts[r.id]].add(r.shard)
    split = sum(len(s) > 1 for s in by_text.values())
    assert split <= 60
