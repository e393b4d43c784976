import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardlake.llm import source_divergence as sd

SCHEMA = "lang string, source string, text string"


def brute_force(rows, least_docs=3, top=200):
    docs, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang or ""].update(set(words))
        groups[lang or "", source or ""].update(words)
    result = []
    for (lang, source), own in groups.items():
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        sources = {s: c for (x, s), c in groups.items() if x == lang}

        def probabilities(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (counts[w] + 1) // (total + len(kept)) for w in kept}

        p, f = probabilities(own), lambda a, b: (a - b) ** 2 // b
        pairs = []
        for other in sources.keys() - {source}:
            q = probabilities(sources[other])
            pairs.append((other, sum(f(p[w], q[w]) for w in kept)))
        q = probabilities(sum(sources.values(), Counter()))
        terms = [(w, f(p[w], q[w])) for w in kept if own[w] and p[w] > q[w]]
        for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
            items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            result += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(items, 1)]
    return sorted(result)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{a}{b}" for a in "abcdefghijkl" for b in "abcdefghijklmn"] + ["É", "é", "The", "THE", "tHe1the"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", "Z", None]),
             " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(120)))) for _ in range(400)]
    # A language that keeps no term, one with a single source, and a group without terms.
    rows += [("xx", "a", "one"), ("xx", "b", None), ("yy", "a", "two two"), ("en", "silent", None), ("en", "silent", "123 -")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("term", "p", "n", "rank")})
    expected = brute_force(rows)
    assert rows_of(sd.source_divergence(docs)) == expected
    assert ("xx", "a", "pair", "b", 0, 1) in expected
    monkeypatch.setattr(sd, "PART_TERMS", 50)
    assert rows_of(sd.source_divergence(docs, top=5)) == brute_force(rows, top=5)


def test_counts_passed_on_in_parts_add_up(spark, monkeypatch):
    monkeypatch.setattr(sd, "HELD_TERMS", 3)
    rows = [("en", "ab"[i % 2], f"x y{'z' * (i % 7)} " * (i % 5)) for i in range(50)]
    assert rows_of(sd.source_divergence(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_empty_table_and_long_text(spark):
    assert rows_of(sd.source_divergence(spark.createDataFrame([], SCHEMA))) == []
    rows = [("en", "a", "word " * 300_000), ("en", "b", "é" * 500_000), ("en", "b", "word"), ("en", "c", "word other")]
    assert rows_of(sd.source_divergence(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_given_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "source", "text").collect()]
    assert rows_of(sd.source_divergence_job(spark, small_dir)) == brute_force(rows)
