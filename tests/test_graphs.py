"""Connected components on shapes that defeat slow label propagation."""

from __future__ import annotations

import random

import brute
from auditlens.operators.graphs import connected_components


def test_components_match_union_find(spark):
    rng = random.Random(5)
    names = [f"n{rng.randrange(10**9):09d}" for _ in range(400)]
    edges = []
    # A long path visiting nodes in scrambled label order.
    path = names[:200]
    edges += list(zip(path, path[1:]))
    # A cycle, a star and a few isolated pairs.
    cycle = names[200:260]
    edges += list(zip(cycle, cycle[1:] + cycle[:1]))
    hub, spokes = names[260], names[261:330]
    edges += [(s, hub) for s in spokes]
    pairs = names[330:400]
    edges += list(zip(pairs[::2], pairs[1::2]))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    find = brute.components(edges)
    groups = {}
    for n in {x for e in edges for x in e}:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want
