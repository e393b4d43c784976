import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cardlake.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """The same result from nested prefixes in memory."""
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in convs.items()}
    members = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    result = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = lambda x: sum(len(y) == len(x) + 1 and y[:len(x)] == x for y in below)
        ends = ",".join(str(c) for c in sorted(own) if paths[c] == node)
        result.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children(node),
                       sum(not children(x) for x in below),
                       sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
                       hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=str)


def made_up_turns(seed, n):
    """Made-up chat turns; few texts, so that many conversations begin alike."""
    rng = random.Random(seed)
    texts = ["hello there", "", None, "one two three", "a"]
    rows = [(c * 3000 - 9000, t, rng.choice(["user", "system", None]), rng.choice(texts)) for c in range(n) for t in range(rng.randrange(1, 7))]
    rng.shuffle(rows)
    return rows


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_matches_nested_prefixes(spark):
    rows = made_up_turns(3, 60)
    # Null turns come first, equal turns go by role and text, repeated rows count twice, ids may be missing.
    rows += [(7, None, "user", "late"), (7, 1, "b", "x"), (7, 1, "a", "y"), (7, 1, "a", "y"), (None, 0, "user", "hello there")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("place", "node", "depth", "_range")})
    assert result(pt.prefix_trie(turns)) == brute_force(rows)


def test_blocks_and_long_conversations_add_up(spark, monkeypatch):
    monkeypatch.setattr(pt, "BLOCK", 8)
    rows = made_up_turns(4, 40) + [(1, t, "user", f"t{t % 3}") for t in range(60)] + [(2, t, "user", f"t{t % 3}") for t in range(50)]
    assert result(pt.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_empty_table_and_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert result(pt.prefix_trie(empty)) == []
    ids = spark.createDataFrame([(5,), (3,), (3,)], "conv_id long")
    found = pt.placed_turns_trie(pt.with_places(empty), ids)
    assert result(found) == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
