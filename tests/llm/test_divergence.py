"""Divergence of sources against a plain version in Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from searchtally.llm import divergence
from searchtally.llm.divergence import source_divergence, terms


def plain_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_divergence(rows, top=200):
    docs = [(lang or "", source or "", Counter(plain_terms(text))) for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for d in docs if d[0] == lang for t in d[2])
        kept = sorted(t for t, n in held.items() if n >= 3)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        counts = {s: sum((d[2] for d in docs if d[:2] == (lang, s)), Counter()) for s in {d[1] for d in docs if d[0] == lang}}
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pair = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in counts if o != s]
            term = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, n + 1) for n, (value, item) in enumerate(found[:limit])]
    return sorted(out)


@pytest.mark.parametrize("text", ["", "Ab cD1e_f", "É中 文,x y\x00z", "\U0001f600'z", "[a]{b}@`C~\x7fd"])
def test_terms(text):
    assert [t.decode() for t in terms(text.encode())] == plain_terms(text)


@pytest.mark.parametrize("kept_counts", [400_000, 50])
def test_all_values(spark, monkeypatch, kept_counts):
    monkeypatch.setattr(divergence, "KEPT_COUNTS", kept_counts)
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "abcdéZ文" for b in "klmnopq"]
    rows = []
    for _ in range(150):
        some = rng.sample(words, 12)
        rows.append((rng.choice(["en", "de", None]), rng.choice(["x", "y", "z", "", None, "ü"]), " ".join(rng.choices(some, k=30))))
    rows += [("en", "silent", None), ("en", "silent", "123"), ("fr", "one", "few words"), ("fr", "two", ""), ("it", "alone", "a b")]
    rows += [("de", "x", "long " * 50_000)] * 3
    docs = spark.createDataFrame([(*r, "odd") for r in rows], "lang string, source string, text string, term string")
    got = sorted(tuple(r) for r in source_divergence(docs.repartition(6), top_terms=9).collect())
    assert got == plain_divergence(rows, 9)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
