"""Near-duplicate vectors against all pairs, on made-up vectors with every kind of odd value."""

from __future__ import annotations

import numpy as np

from qaflow.llm import near_vectors


def test_links_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + draw.normal(size=8) * 0.12).tolist(), i % 2) for i in range(400)]
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(30)] + [(1100, [2 * x for x in rows[5][1]], rows[5][2])]
    odd = [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 8, 1), (2003, [1.0, None] * 4, 1), (2004, [float("nan")] * 8, 1),
           (2005, [float("inf")] * 8, 1), (2006, rows[5][1], None), (2007, [1.0, 2.0], 1), (2008, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_vectors(table, cell_vectors=40).collect()}

    usable = rows + odd[-2:]
    ids = np.array([r[0] for r in usable])
    links = np.zeros((len(ids), len(ids)), bool)
    for i, (_, a, x) in enumerate(usable):
        for j, (_, b, y) in enumerate(usable):
            links[i, j] = i != j and x == y and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    label = ids.copy()
    for _ in range(60):
        label = np.minimum(label, np.where(links, label[None], 1 << 40).min(axis=1))
    want = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, links.sum(axis=1), label, strict=True)}
    assert got == want | {r[0]: (0, r[0], True) for r in odd[:-2]}
    assert near_vectors.link_vectors(table.where("vec_id < 0")).count() == 0


def test_a_narrow_cluster_is_one_cell_compared_by_bounded_blocks(spark):
    draw = np.random.default_rng(4)
    vectors = np.concatenate([draw.normal(size=8) + draw.normal(size=(600, 8)) * 0.02, draw.normal(size=(50, 8))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(near_vectors.set_apart(near_vectors.spherical_kmeans(vectors[:600], 15), 0.98)) == 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    cells = table.selectExpr("label", "8 as width", "0 as cell", "vec_id as id")
    sizes = [r["count"] for r in near_vectors.paired_blocks(cells, 50).groupBy("low", "high").count().collect()]
    assert len(sizes) == 13 * 14 / 2 and max(sizes) < 200
    got = {r.vec_id: r.n_links for r in near_vectors.link_vectors(table, cell_vectors=40, block_vectors=50).collect()}
    assert got == dict(enumerate(((vectors @ vectors.T >= 0.98).sum(axis=1) - 1).tolist()))
