"""Near-duplicate embeddings against all pairs computed directly, and link components."""

from __future__ import annotations

import numpy as np

from tidemark.llm.components import connected_components
from tidemark.llm.vectors import near_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 16))
    points = np.concatenate([centers[rng.integers(30, size=300)] + rng.normal(scale=0.25, size=(300, 16)), centers])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, points[0].tolist()), (901, (points[0] * 4).tolist())]
    unit = np.array([p for _, p in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    ids = np.array([i for i, _ in rows])
    lowest = ids.copy()
    while (next_ := np.array([lowest[n].min() for n in near])).tolist() != lowest.tolist():
        lowest = next_
    wanted = {int(i): (int(n.sum()) - 1, int(c)) for i, n, c in zip(ids, near, lowest)}
    odd = [(950, None), (951, [0.0] * 16), (952, [1.0, None]), (953, [float("nan")] * 16), (None, rows[0][1]), (954, [])]
    wanted |= {i: (0, i) for i, _ in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = near_vectors(table, node_vectors=64).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == wanted
    assert near_vectors(table.where("false")).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 100 for i in range(100, 141)} | {i: 500 for i in range(500, 560)}


def test_copies_that_differ_by_rounding(spark):
    vector = np.random.default_rng(2).normal(size=24)
    rows = [(i, (vector * (1 + i / 7)).tolist()) for i in range(600)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(599, 0)}
