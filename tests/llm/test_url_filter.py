"""Url rules against plain string handling, and host standing against matrices."""

from __future__ import annotations

import re

import numpy as np

from searchtally.llm.url_filter import DAMPING, RULES, host_standing, judge_pages, page_verdicts
from tests.conftest import data_dir


def plain_rule(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *max(fit, default=(0, None, None))[1:])


def test_all_pages(spark):
    base = data_dir("sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    rows = page_verdicts(spark, base).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_standing(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("d", "c", 5)]
    seeds = [("trust", "a"), ("distrust", "c")]
    got = {r.host: (r.trust, r.distrust) for r in host_standing(
        spark.createDataFrame(links, "source string, target string, links long"),
        spark.createDataFrame(seeds, "kind string, host string"), max_rounds=60).collect()}
    flow = np.zeros((4, 4))
    for s, t, n in links:
        flow["abcd".index(s), "abcd".index(t)] = n
    for k, (matrix, seed) in enumerate([(flow, 0), (flow.T, 2)]):
        out = matrix.sum(axis=1, keepdims=True)
        share = np.divide(matrix, out, out=np.zeros_like(matrix), where=out > 0)
        want = np.linalg.solve(np.eye(4) - DAMPING * share.T, (1 - DAMPING) * np.eye(4)[seed])
        assert np.allclose([got.get(h, (0, 0))[k] for h in "abcd"], want, atol=1e-3)


def test_standing_reaches_far_hosts(spark):
    links = [(f"h{i}", f"h{i + 1}", 1) for i in range(25)]
    rows = host_standing(spark.createDataFrame(links, "source string, target string, links long"),
                         spark.createDataFrame([("distrust", "h25")], "kind string, host string")).collect()
    assert {r.host for r in rows if r.distrust > 0} == {f"h{i}" for i in range(26)}


def test_odd_pages(spark):
    schema = "page_id long, url string, html string, host string, verdict string"
    assert judge_pages(spark.createDataFrame([], schema)).collect() == []
    link = '<a HREF="https://X.example.com/en/9">x</a>'
    rows = [(1, None, None, "h", "v"), (2, "no scheme", link, None, None), (None, "http://A.ORG", link * 3, None, None),
            (3, "http://x.example.com/en/1", None, None, None), (3, "http://x.example.com/en/1", None, None, None),
            (4, "http://b.org/x?u=http://q.com/", "<p>" * 50_000, None, None), (5, "x://net", "", None, None),
            (6, "://com/#a", "", None, None)]
    got = sorted(((r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in judge_pages(
        spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(0, "a.org", "", None, "block"), (1, "", "", None, "allow"), (2, "", "", None, "allow"),
                   (3, "x.example.com", "/en/1", "example.com/en/", "block"),
                   (3, "x.example.com", "/en/1", "example.com/en/", "block"), (4, "b.org", "/x", None, "allow"),
                   (5, "net", "", None, "allow"), (6, "com", "/", "com/", "allow")]
