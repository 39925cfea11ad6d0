"""Personal data: the patterns against plain regular expressions, and the field.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from searchtally.llm.personal_data import (ALWAYS_TRAINED, KINDS, STRETCH, Lattice, find_personal_data, find_stretches, fit_field,
                                           mask_personal_data, masked, passes_luhn, pattern_spans, personal_data_spans, personal_spans,
                                           train_field)
from tests.conftest import data_dir

CARD = "4111111111111111"


def plain_spans(text):
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", "+", " ", "1", "25", "256", "0007", "1.2.3.4", CARD, "(", ")", "é", "%", "_",
             "+1 (017) 555-7713", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert pattern_spans(text) == plain_spans(text)


def test_stretches():
    rng = random.Random(8)
    parts = ["a", "é", "中文", "1", "@", "23", "٣", ".", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u2003", "\u200b"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert [m.span() for m in find_stretches(text)] == [m.span() for m in STRETCH.finditer(text)]


def test_long_words_without_digits_are_passed_over_at_once():
    assert find_stretches("中" * 3_000_000) == []
    assert [m.span() for m in find_stretches("中" * 1_000_000 + " a1 2 b")] == [(1_000_001, 1_000_005)]


@pytest.fixture(scope="module")
def weights():
    return fit_field(list(ALWAYS_TRAINED))


def test_field_sums_over_all_cuts(weights):
    lattice = Lattice("12 345 67")
    scores, n = lattice.scores(weights / 9), len(lattice.bounds) - 1
    total, expected = 0.0, np.zeros_like(scores)
    for used in product([0, 1], repeat=len(lattice.spans)):
        spans = [k for k, u in enumerate(used) if u]
        cells = [c for k in spans for c in range(*lattice.spans[k])]
        if len(cells) != len(set(cells)):
            continue
        for kinds in product(range(len(KINDS)), repeat=len(spans)):
            p = np.exp(sum(scores[k, kind] for k, kind in zip(spans, kinds)))
            total += p
            for k, kind in zip(spans, kinds):
                expected[k, kind] += p
    assert n > 3 and np.allclose(lattice.expected(weights / 9), expected / total)


def test_field_finds_what_patterns_miss(weights):
    text = f"paid with {CARD} 5500005555555559 today"
    assert pattern_spans(text) == []
    assert personal_spans(text, weights) == [("card", 10, 26, False), ("card", 27, 43, False)]
    assert masked(text, weights) == "paid with <card> <card> today"
    assert personal_spans("order 4111111111111112 of 2024-11-05, version 3.0.1", weights) == []


def test_all_documents(spark):
    base = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = personal_data_spans(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = r.spans.split(",") if r.spans else []
        assert {f"{k}:{a}:{b}" for a, b, k in plain_spans(texts[r.doc_id])} <= set(spans)
        assert [sum(s.startswith(k) for s in spans) for k in KINDS] == [r.n_email, r.n_ip, r.n_card, r.n_phone]


def test_odd_documents(spark):
    schema = "doc_id long, text string, found string, spans string"
    empty = spark.createDataFrame([], schema)
    assert mask_personal_data(empty).collect() == []
    rows = [(1, None, "x", None), (2, "", None, "y"), (None, f"see {CARD}", None, None), (4, "1" * 100_000, None, None),
            (5, "@" * 10_000 + " a" * 10_000, None, None), (5, "1 " * 5_000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    found = docs.select(find_personal_data("text", train_field(docs)).alias("f")).collect()
    assert [len(r.f) for r in found] == [0, 0, 1, 0, 0, 0]
    got = mask_personal_data(docs)
    assert got.columns == docs.columns and [r.text for r in got.collect()][:3] == [None, "", "see <card>"]
