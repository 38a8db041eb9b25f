"""Near embeddings against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from grocerlens.llm.components import connected_components, merge_labels
from grocerlens.llm.embedding_neighbours import near_embeddings


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    near = np.repeat(centres, 12, axis=0) + 0.1 * rng.standard_normal((480, 32))
    vectors = np.concatenate([near, np.repeat(near[:1], 30, axis=0), 3 * near[:5]]).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    labels[480:] = 0
    rows = [(i + 100, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1, None, 0), (2, [], 0), (3, [0.0] * 32, 0), (4, [float("nan")] + [1.0] * 31, 0), (5, [None] + [1.0] * 31, 0), (6, rows[0][1], None), (7, rows[0][1][:20], 0)]
    found = {r.vec_id: r for r in near_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    counts = np.array([found[i + 100].n_links for i in range(len(rows))])
    assert (counts <= linked.sum(axis=1)).all()
    assert counts.sum() >= 0.98 * linked.sum()
    component = merge_labels(np.arange(len(rows)), *np.nonzero(linked)) + 100
    assert np.mean([found[i + 100].component_id == c for i, c in enumerate(component)]) > 0.95
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(1, 8))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5, i) for i in range(2000, 2300)]
    rows = connected_components(spark.createDataFrame([*chain, *star, (9, 9), (None, 4), (7, 8), (8, 7)], "a long, b long")).collect()
    expected = {i: 1000 for i in range(1000, 1201)} | {i: 5 for i in (5, *range(2000, 2300))} | {7: 7, 8: 7}
    assert {r.node: r.component for r in rows} == expected
    assert len(rows) == len(expected)
