"""Connected components against a plain search, on long paths, stars and random graphs."""

from __future__ import annotations

import random

from qaflow.operators.graph import connected_components


def components(n: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return dict(enumerate(label))


def test_components_of_paths_stars_and_random_edges(spark):
    draw = random.Random(5)
    path = [(i, i + 1) for i in range(300)]
    draw.shuffle(path)
    star = [(400, i) for i in range(310, 500) if i != 400]
    loose = [(draw.randrange(500, 700), draw.randrange(500, 700)) for _ in range(80)]
    edges = path + star + loose + path[:5]
    got = connected_components(spark.range(700).withColumnRenamed("id", "vertex"),
                               spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    want = components(700, edges)
    assert {r.vertex: r.component for r in got} == want
    assert all(r["size"] == sum(c == r.component for c in want.values()) for r in got[:20])


def test_no_edges(spark):
    got = connected_components(spark.range(3).withColumnRenamed("id", "vertex"), spark.createDataFrame([], "src bigint, dst bigint"))
    assert sorted(map(tuple, got.collect())) == [(0, 0, 1), (1, 1, 1), (2, 2, 1)]
