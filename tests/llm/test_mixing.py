"""Mixing: targets, repeats and training positions."""

from __future__ import annotations

import re

import numpy as np

from searchtally.llm.mixing import integrate_schedules, mix, mixed_documents, source_mix
from tests.conftest import data_dir


def test_excess_is_shared_again():
    sizes = {"a": 100, "b": 1000, "c": 1000}
    shares = integrate_schedules(sizes, {"a": [3], "b": [1], "c": [2]}, 1.5 * 2100)
    assert [round(shares[s].target, 6) for s in "abc"] == [200, 983.333333, 1966.666667]


def test_schedule_that_changes():
    shares = integrate_schedules({"a": 10**6, "b": 10**6}, {"a": [1, 0], "b": [0, 1]}, 1000)
    assert round(shares["a"].target) == round(shares["b"].target) == 500
    # A share that falls from 1 to 0 owes 1 - (1 - t)^2 of its target by t.
    t = np.linspace(0, 1, 9)
    assert np.allclose(shares["a"].moments(500 * (1 - (1 - t) ** 2)), t, atol=3e-3)
    assert np.allclose(shares["b"].moments(500 * t ** 2), t, atol=3e-3)


def test_all_documents(spark):
    base = data_dir("sf0.01")
    rows = source_mix(spark, base).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {r.doc_id: r["size"] for r in rows} == {
        d: len(re.findall("[^\x20\x09-\x0d]+", r.text or "")) for d, r in docs.items()}
    by_source = {}
    for r in rows:
        assert r.taken <= 2 * r["size"] and len(r.positions) == r.copies and all(0 <= p <= 1 for p in r.positions)
        by_source.setdefault(docs[r.doc_id].source, []).append(r)
    assert abs(sum(s[0].target for s in by_source.values()) / sum(r["size"] for r in rows) - 1.5) < 1e-9
    for own in by_source.values():
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target
    assert sorted(rows, key=str) == sorted(source_mix(spark, base).collect(), key=str)


def test_long_documents_leave_room_for_short_ones(spark):
    sizes = [60_000, 700, 700, *[1000] * 40]
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    for share in (0.1, 0.3, 0.35, 1.3):
        rows = mix(docs, total_share=share).collect()
        missing = rows[0].target - sum(r["size"] * r.copies for r in rows)
        assert abs(missing) <= 500
        begins = sorted((p, r["size"]) for r in rows for p in r.positions)
        ends = np.cumsum([0, *[size for _, size in begins]])[:-1]
        assert np.allclose([p for p, _ in begins], ends / rows[0].target)


def test_odd_documents(spark):
    schema = "doc_id long, text string, source string, size string, positions string"
    assert mix(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b c", "x", "s", None), (1, "a b c", "x", "s", None), (None, "d e", None, None, None),
            (2, None, None, None, "p"), (3, "", "y", None, None), (4, "f " * 30_000, "z", None, None)]
    docs = spark.createDataFrame(rows, schema)
    got = mix(docs).collect()
    assert len(got) == len(rows) and sorted(r["size"] for r in got) == [0, 0, 2, 3, 3, 30_000]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.doc_id: r["size"] for r in got}
    assert sum(r["size"] * r.copies for r in got) == sum(words[r.doc_id] for r in mixed.collect())


def test_positions_are_worked_out_once(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "y"), (3, "f", None)], "doc_id long, text string, source string")
    chosen = mix(docs).filter("copies > 0")
    assert all(r.copies == len(r.positions) for r in chosen.collect())
    assert chosen._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
