"""Links and components of vectors against brute force."""

from __future__ import annotations

import numpy as np

from ghostwatch.llm import vector_links
from ghostwatch.llm.vector_links import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def clustered(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, 32))
    out = []
    for i in range(n):
        centre = centres[0] if i % 5 == 0 else centres[rng.integers(len(centres))]
        vector = centre + rng.normal(size=32) * rng.choice([0.05, 0.25, 0.35])
        out.append((i, vector.astype(np.float32).tolist(), int(i % 3 > 0), "x"))
    return out + [(n + i, out[5][1], out[5][2], "copy") for i in range(30)]


def brute_force(rows, least):
    v = np.array([r[1] for r in rows], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (v @ v.T >= least) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    while True:
        lower = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
        if (lower == component).all():
            return linked.sum(axis=1), component
        component = lower


def test_links_and_components(spark, monkeypatch):
    rows = clustered(3000, 1)
    links, component = brute_force(rows, 0.93)
    df = spark.createDataFrame(rows, SCHEMA)
    for shard_vectors in (16_384, 700):
        monkeypatch.setattr(vector_links, "SHARD_VECTORS", shard_vectors)
        got = {r.vec_id: r for r in linked_vectors(df).collect()}
        assert len(got) == len(rows)
        n = np.array([got[i].n_links for i in range(len(rows))])
        assert (n <= links).all() and n.sum() >= 0.99 * links.sum()
        same = np.array([got[i].component_id for i in range(len(rows))]) == component
        assert same.mean() >= 0.99 and all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_rows_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1, ""), (2, [], 1, ""), (3, [0.0, 0.0], 1, ""), (4, [1.0, None], 1, ""), (5, [nan, 1.0], 1, ""),
            (6, [inf, 1.0], 1, ""), (7, [1.0, 0.0], None, ""), (8, [1.0, 0.0], 1, ""), (9, [2.0, 0.1], 1, None),
            (10, [1.0, 0.0, 0.0], 1, ""), (11, [-1.0, 0.0], 1, ""), (12, [1.0, 0.0], 2, ""), (None, [1.0, 0.0], 1, ""),
            (13, [3e38, 0.0], 1, "")]
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    alone = {i: (0, i) for i in (1, 2, 3, 4, 5, 6, 7, 10, 11, 12, None)}
    assert got == alone | {8: (2, 8), 9: (2, 8), 13: (2, 8)}
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
