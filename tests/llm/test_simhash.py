"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from searchtally.llm.components import connected_components
from searchtally.llm.simhash import (fingerprint_links, index_positions, keep_one_of_each_group, near_duplicate_groups,
                                     text_fingerprint)


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\x0b\x0c\r":
        words = words.replace(white, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "Two words", "a b c", "A  b\nC d e f g",
                                  "École 中文 x \U0001f600 y", "same same same same same"])
def test_fingerprint(text):
    assert text_fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("shared", range(2, 9))
def test_shared_bytes_meet_in_two_index_entries(shared):
    choices = index_positions(shared)
    assert {len(c) for c in choices} == {shared - 1}
    assert all(sum(set(c) <= set(held) for c in choices) >= 2 for held in combinations(range(8), shared))


def test_few_index_entries_for_the_usual_distance():
    assert len(index_positions(5)) == 32


@pytest.mark.parametrize("max_bits", range(7))
def test_links_of_fingerprints(spark, max_bits):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in range(1, 8):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
           .collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    assert got == want and bool(want) == (max_bits > 0)


def test_index_entries_are_never_broadcast(spark):
    links = fingerprint_links(spark.range(100).selectExpr("id AS fingerprint").distinct())
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_classes_of_documents_are_never_broadcast(spark):
    groups = near_duplicate_groups(spark.range(100).selectExpr("id AS doc_id", "concat('word ', id) AS text"))
    assert groups.count() == 100
    groups.collect()
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_groups_of_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=150)
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(150)] = "other"
            rows.append(" ".join(copy))
    rows += [None, "", "   ", rows[0], rows[0]]
    table = [(i, t, "x") for i, t in enumerate(rows)]
    prints = {i: plain_fingerprint(t) for i, t, _ in table}
    want = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = spark.createDataFrame(table, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    odd = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "z")], schema)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicate_groups(odd).collect()) == [
        ("1", "1"), ("1", "1"), ("None", "1"), ("None", "None")]
    assert keep_one_of_each_group(odd).count() == 4


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    got = {r.node: r.component_id for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}
