"""Near vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from searchtally.llm.near_vectors import CapFilters, embedding_groups, near_vector_groups, near_vector_links, summarise_links
from tests.conftest import data_dir


def plain_groups(rows, min_cosine=0.98):
    """(n_links, component) by place; rows are (id, label, vector or None)."""
    unit = [np.asarray(v, float) / np.linalg.norm(np.asarray(v, float)) if v is not None else None for _, _, v in rows]
    links = {i: [j for j in range(len(rows)) if i != j and unit[i] is not None and unit[j] is not None
                 and rows[i][1] == rows[j][1] and rows[i][1] is not None and len(unit[i]) == len(unit[j])
                 and unit[i] @ unit[j] >= min_cosine] for i in range(len(rows))}
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out.append((rows[i][0], len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def test_filters_catch_near_vectors():
    rng = np.random.default_rng(3)
    for dimension, codewords in ((64, 64), (64, 450), (7, 64), (64, 4096)):
        x = CapFilters._unit(rng.normal(size=(800, dimension)))
        side = rng.normal(size=x.shape)
        side = CapFilters._unit(side - (side * x).sum(axis=1, keepdims=True) * x)
        y = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * side
        filters = CapFilters(dimension, codewords)
        assert np.mean([bool(set(a) & set(b)) for a, b in zip(filters.of(x), filters.of(y))]) > 0.99


def test_all_embeddings(spark):
    base = data_dir("sf0.01")
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_groups(spark, base).collect())
    assert got == plain_groups(rows)


def test_groups_of_made_up_vectors(spark):
    rng = np.random.default_rng(9)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=24)
        rows += [(len(rows) + k, k % 2, (centre + rng.normal(size=24) * 0.12).tolist()) for k in range(rng.integers(1, 9))]
    rows += [(len(rows) + k, 1, [v * 2 for v in rows[0][2]]) for k in range(3)]
    got = near_vector_groups(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == plain_groups(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>, component_id string, vector string"
    assert near_vector_groups(spark.createDataFrame([], schema)).collect() == []
    vectors = [(1, 1, None), (2, 1, []), (3, 1, [0.0, 0.0]), (4, 1, [1.0, None]), (5, 1, [float("nan"), 1.0]),
               (6, 1, [float("inf"), 1.0]), (7, None, [1.0, 1.0]), (8, 1, [1.0, 1.0]), (9, 1, [2.0, 2.0]), (9, 1, [2.0, 2.0]),
               (10, 2, [1.0, 1.0]), (11, 1, [1.0, 1.0, 0.0])]
    got = near_vector_groups(spark.createDataFrame([(*v, "x", None) for v in vectors], schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(
        [(i, 0, i) for i in (1, 2, 3, 4, 5, 6, 7, 10, 11)] + [(8, 2, 8), (9, 2, 8), (9, 2, 8)])


def test_links_are_summed_up():
    links = pd.DataFrame([(1, 5, 1, 2), (3, 5, 1, 2), (2, 3, 4, 1), (7, 9, 1, 1)], columns=["a", "b", "a_copies", "b_copies"])
    assert summarise_links(links).to_numpy().tolist() == [[1, 2, 1], [2, 1, 1], [3, 6, 1], [5, 2, 1], [7, 1, 7], [9, 1, 7]]
    chain = pd.DataFrame({"a": range(999), "b": range(1, 1000), "a_copies": 1, "b_copies": 1}).sample(frac=1, random_state=1)
    assert set(summarise_links(chain)["root"]) == {0}


def test_a_large_group_passes_on_few_rows(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    rows = [(i, 1, (centre + rng.normal(size=32) * 0.05).tolist(), 1) for i in range(600)]
    found = near_vector_links(spark.createDataFrame(rows, "node long, label int, vector array<double>, copies long"), 64).collect()
    assert sum(r.others for r in found) == 600 * 599 and len(found) < 600 * 10
