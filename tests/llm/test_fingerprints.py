"""Winnowing against a plain version, and its guarantees."""

from __future__ import annotations

import random

from searchtally.llm.fingerprints import WINDOW, WORDS, fingerprint_digest, likeness, with_fingerprint


def plain_picks(hashes, window):
    """Positions of each window's smallest hash, rightmost on ties."""
    if not hashes:
        return []
    low = [h & ~((1 << 31) - 1) for h in hashes]
    last = max(len(hashes) - window, 0)
    picks = [min(range(i, min(i + window, len(hashes))), key=lambda p: (low[p], -p)) for i in range(last + 1)]
    return list(dict.fromkeys(picks))


def test_picks(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)] + ["中文字符很长" * 3, "x" * 50]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    every = {r.id: [(p.position, p.hash) for p in r.f] for r in with_fingerprint(table, "text", "f", window=1).collect()}
    got = {r.id: [(p.position, p.hash) for p in r.f] for r in with_fingerprint(table, "text", "f").collect()}
    for i, text in enumerate(texts):
        n = len(text.split()) if i < 60 else {60: 18, 61: 1}[i]
        # A window of one keeps every hash, but of equal ones only those at their own places.
        assert [p for p, _ in every[i]] == list(range(max(n - WORDS + 1, min(n, 1))))
        assert got[i] == [every[i][p] for p in plain_picks([h for _, h in every[i]], WINDOW)]


def test_shared_passages_and_changes_show(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for i in range(80):
        shared = [word() for _ in range(WORDS + WINDOW - 1)]
        a, b = ([word() for _ in range(rng.randint(0, 30))] + shared + [word() for _ in range(9)] for _ in range(2))
        changed = list(a)
        changed[rng.randrange(WORDS - 1, len(a) - WORDS + 1)] = "other"
        rows.append((i, " ".join(a), " ".join(b), " ".join(changed)))
    df = spark.createDataFrame(rows, "id long, a string, b string, changed string")
    for name in ("a", "b", "changed"):
        df = with_fingerprint(df, name, f"{name}_print")
    for r in df.select(likeness("a_print", "b_print").alias("near"), likeness("a_print", "a_print").alias("self"),
                       (fingerprint_digest("a_print") == fingerprint_digest("changed_print")).alias("unchanged")).collect():
        assert 0 < r.near < 1 and r.self == 1 and not r.unchanged


def test_odd_texts(spark):
    rows = [(None, "x"), ("", "x"), (" \n", None), ("one", None), ("one", None), ("word " * 60_000, None)]
    df = with_fingerprint(spark.createDataFrame(rows, "text string, fingerprint string"), "text")
    assert df.columns == ["text", "fingerprint"]
    assert [len(r.fingerprint) for r in df.collect()][:5] == [0, 0, 0, 1, 1]
    assert df.limit(0).collect() == []
    assert df.select(likeness("fingerprint", "fingerprint").alias("x")).first().x == 1
