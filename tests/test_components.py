import random

from cardlake.operators.components import connected_components


def smallest_reachable(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(frame, "a", "b").collect()}


def test_random_graph_loops_and_repeats(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(7, 7), (900, 900), (1, 2), (2, 1)]
    assert components(spark, edges) == smallest_reachable(edges)


def test_long_chain_in_mixed_order(spark):
    nodes = list(range(1500))
    random.Random(3).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    assert set(components(spark, edges).values()) == {0}


def test_null_ends_and_no_edges(spark):
    assert components(spark, [(1, None), (None, 2), (3, 4)]) == {3: 3, 4: 3}
    assert components(spark, []) == {}
