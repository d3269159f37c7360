"""Connected components of chains, stars and repeated edges."""

import random

from footfall.llm.components import connected_components


def test_components_equal_a_walk_through_the_graph(spark):
    rng = random.Random(5)
    names = rng.sample(range(-10**15, 10**15), 400)
    edges = list(zip(names[:150], names[1:150]))  # a chain in random order
    edges += [(names[200], other) for other in names[201:300]]  # a star
    edges += [(rng.choice(names[300:]), rng.choice(names[300:])) for _ in range(60)]
    edges += edges[:20] + [(b, a) for a, b in edges[:20]] + [(names[0], names[0])]

    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        waiting = [node]
        while waiting:
            if (found := waiting.pop()) not in expected:
                expected[found] = node
                waiting += near[found]

    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(expected)
    assert {row["node"]: row["component"] for row in rows} == expected


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
