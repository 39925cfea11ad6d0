"""Spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from searchtally.llm import spelling
from searchtally.llm.spelling import letter_runs, near_words, one_edit_pairs, spelling_forms


def one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def plain_forms(texts, min_letters=5, min_count=3):
    counts = Counter()
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lower))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    forms, rows = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = n, len(near)
    out = []
    for w, (n, near) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, near, counts.get(forms[w])))
    return sorted(out)


def some_texts(rng, letters, words=70, texts=40):
    known = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(words)]
    for w in list(known):
        at = rng.randrange(len(w))
        known += [w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:]]
    weights = [1 / (i + 1) for i in range(len(known))]
    return [rng.choice([" ", ", ", "1", " ", "中"]).join(rng.choices(known, weights, k=60)) for _ in range(texts)]


def test_letter_runs():
    assert letter_runs("L'ÉCOLE straße’s Ωmega x2y × ÷¿") == [
        w.encode("latin-1") for w in ["l", "École", "straße", "s", "mega", "x", "y", "×", "÷"]]
    assert letter_runs(None) == letter_runs("") == letter_runs("12 中") == []


def test_pairs_of_a_sorted_list():
    rng = random.Random(3)
    for _ in range(200):
        words = sorted({"a" + "".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(40)})
        want = {(i, j) for j, b in enumerate(words) for i, a in enumerate(words[:j]) if one_edit(a, b)}
        found = list(one_edit_pairs(words))
        assert set(found) == want and len(found) == len(want)


@pytest.mark.parametrize("group_words", [50_000, 3])
def test_forms(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    texts = some_texts(random.Random(group_words), "abcdEé") + [None, "", "a" * 50_000, "vowels vowel vowel voweel voweel voweel voweel"] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(5)
    got = sorted(tuple(r) for r in spelling_forms(docs).collect())
    want = plain_forms(texts)
    assert got == want
    assert ("vowels", "vowel", "voweel", 3, 1, 6) in want and any(r[4] > 1 for r in want)


def test_few_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_forms(empty).collect() == []
    alone = spark.createDataFrame([("single " * 3,), (None,)], "text string")
    assert [tuple(r) for r in spelling_forms(alone).collect()] == [("single", None, "single", 3, 0, None)]
    with pytest.raises(ValueError):
        spelling_forms(alone, times=1)
    with pytest.raises(ValueError):
        near_words(alone, 1)
