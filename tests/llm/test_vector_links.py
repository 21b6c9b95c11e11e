"""Links between vectors against a comparison of all pairs, on made-up clusters."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paneltide.llm import vector_links
from paneltide.llm.vector_links import linked_vectors


def made_up_vectors() -> list[tuple]:
    """Noise, one large tight group, one looser group, small groups, and odd rows."""
    rng = np.random.default_rng(7)
    noise = lambda n: rng.normal(size=(n, 16))
    around = lambda n, spread: noise(1) + spread * noise(n)
    vectors = np.concatenate([noise(300), around(400, 0.12), around(150, 0.3), *(around(3, 0.1) for _ in range(40))])
    rows = [(int(i), v.tolist(), int(i % 50 == 0)) for i, v in enumerate(vectors)]
    nan, inf = math.nan, math.inf
    odd = [None, [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, []]
    rows += [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, rows[0][1], None), (6001, rows[0][1], 0)] * 2
    return rows


def all_pairs(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Links and components by comparing everything."""
    usable = [r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    vectors = np.array([r[1] if u else [0.0] * 16 for r, u in zip(rows, usable, strict=True)])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component, before = np.array([r[0] for r in rows]), None
    while before is None or (before != component).any():
        before = component
        component = np.minimum(component, np.where(linked, component, 10**9).min(1))
    return linked.sum(1), component


@pytest.mark.parametrize("block", [32, 2048])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rows = made_up_vectors()
    links, component = all_pairs(rows)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    got = sorted(tuple(r) for r in linked_vectors(df, recall=1.0).collect())
    expected = sorted((r[0], int(n), int(c), r[0] == c) for r, n, c in zip(rows, links, component, strict=True))
    found, all_ = sum(g[1] for g in got), sum(e[1] for e in expected)
    assert 0.98 * all_ <= found <= all_
    assert all(g[0] == e[0] and g[1] <= e[1] and g[2] >= e[2] for g, e in zip(got, expected, strict=True))
    assert sum(g == e for g, e in zip(got, expected, strict=True)) >= 0.95 * len(expected)


def test_nothing_to_link(spark):
    df = spark.createDataFrame([(1, None, 1), (2, [0.0], 1), (None, None, None)], "vec_id long, embedding array<float>, label int")
    assert sorted(linked_vectors(df).collect(), key=str) == sorted([(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)], key=str)
    assert linked_vectors(df.where("vec_id > 9")).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1)], df.schema)
    assert linked_vectors(one).collect() == [(1, 0, 1, True)]
