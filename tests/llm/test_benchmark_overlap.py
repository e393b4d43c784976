import hashlib
import random
import re

from pyspark.sql import functions as F

from cardlake.llm.benchmark_overlap import contaminated_documents_job, with_overlap, without_overlap

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    result = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            tokens = words(item_text)
            width = min(window, len(tokens))
            wanted = {tuple(tokens[i:i + width]) for i in range(len(tokens) - width + 1)} if width else set()
            for i in range(len(own) - width + 1):
                if tuple(own[i:i + width]) in wanted:
                    hit |= set(range(i, i + width))
                    found.add(item)
        result.append((doc, len(own), len(hit), sorted(found)))
    return sorted(result)


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c", "é", "7x", "don't"]
    text = lambda least, most: rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(rng.randint(least, most)))
    items = [(i, text(3, 30)) for i in range(30)]
    docs = [(i, text(0, 60)) for i in range(60)] + [(100 + i, f"{text(0, 9)} {items[i][1]} . {text(0, 9)}") for i in range(30)]
    return docs, items


def overlaps(spark, docs, items, **options):
    found = with_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options)
    return sorted((r.doc_id, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in found.collect())


def test_matches_brute_force_whatever_the_parts(spark):
    for seed, window in ((1, 10), (2, 4), (3, 6)):
        docs, items = made_up_rows(seed)
        expected = brute_force(docs, items, window)
        assert overlaps(spark, docs, items, window=window) == expected
        assert overlaps(spark, docs, items, window=window, most_words=200) == expected


def test_odd_rows(spark):
    items = [(1, None), (2, " ..."), (3, "one two"), (3, "three four"), (None, "five six"), (4, "x " * 30)]
    docs = [(1, None), (2, ""), (3, "?!"), (4, "ONE, two"), (4, "ONE, two"), (None, "three-four five six"), (5, "x y " * 90_000 + "x " * 10)]
    out = with_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    found = sorted(((r.doc_id, r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in out.collect()), key=str)
    assert found == sorted([(1, 0, 0, []), (2, 0, 0, []), (3, 0, 0, []), (4, 2, 2, [3]), (4, 2, 2, [3]), (None, 4, 4, [3]),
                            (5, 180_010, 10, [4])], key=str)
    assert overlaps(spark, docs[:4], []) == [(1, 0, 0, []), (2, 0, 0, []), (3, 0, 0, []), (4, 2, 0, [])]
    assert overlaps(spark, [], items) == []


def test_removes_passages_and_copied_documents(spark):
    items = spark.createDataFrame([(1, "the cat sat on the mat")], ITEMS)
    docs = [(1, "See: The cat sat, on the mat! Then it slept for hours and hours."), (2, "The cat sat on the mat."), (3, None), (4, "a dog")]
    docs = spark.createDataFrame(docs, DOCS).withColumns({"_overlap": F.lit(1), "items": F.lit("x")})
    out = without_overlap(docs, items)
    assert out.columns == docs.columns
    assert {r.doc_id: (r.text, r._overlap) for r in out.collect()} == {
        1: ("See: ! Then it slept for hours and hours.", 1), 3: (None, 1), 4: ("a dog", 1)}


def test_digests_of_items(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    digest = lambda ids: hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
    expected = [(d, n, hit, len(ids), digest(ids), hit > 0) for d, n, hit, ids in brute_force(docs, items)]
    assert sorted(map(tuple, contaminated_documents_job(spark, small_dir).collect())) == expected
    assert any(row[-1] for row in expected)
