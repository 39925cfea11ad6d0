"""Packing: exact token ids, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from searchtally.llm.packing import fill_sequences, fullest_combination, pack, pack_documents, pack_in_order, packed_documents
from searchtally.llm.tokens import WordTokenizer
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_kept_words_give_the_same_ids(plain):
    rng, kept = random.Random(2), WordTokenizer()
    parts = ["a", "B", "é", "é", "'s", "'t", "1", "½", "_", " ", "\n", "\x1c", "\x85", " ", "Σ", "ς",
             "中", "İ", ".", "<|endoftext|>", "<|", "​", "́", "٣", "Ⅷ", "\U0001f600", "\x00", "\xa0"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(kept.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_fullest_combination_is_fullest():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        available = {n: lengths.count(n) for n in lengths}
        chosen = fullest_combination(available, 60)
        assert all(uses <= available[n] for n, uses in chosen.items())
        rest = sorted(lengths)[:-1]
        best = max(sum(c) for k in range(len(rest) + 1) for c in combinations(rest, k)
                   if sum(c) + max(lengths) <= 60)
        assert sum(n * uses for n, uses in chosen.items()) == best + max(lengths)


def test_few_sequences():
    rng = random.Random(8)
    counts = {}
    for _ in range(20_000):
        n = min(2048, int(rng.lognormvariate(6, 1)) + 1)
        counts[n] = counts.get(n, 0) + 1
    filled = fill_sequences(counts)
    left = dict(counts)
    for repeats, chosen in filled:
        assert sum(n * uses for n, uses in chosen.items()) <= 2048
        for n, uses in chosen.items():
            left[n] -= repeats * uses
    assert not any(left.values())
    assert sum(r for r, _ in filled) <= -(-sum(n * c for n, c in counts.items()) // 2048) * 1.001 + 1


def check_gapless(rows):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    return len(by_sequence)


def test_documents(spark, plain):
    base = data_dir("sf0.001")
    rows = packed_documents(spark, base).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    check_gapless(rows)
    ids = {d: np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for d, t in texts.items()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        assert r.start == r.piece * 2048
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())


def test_sequences_hold_the_ids_of_their_documents(spark, plain):
    texts = {1: "one two three", 2: "word " * 3000, 3: None}
    rows = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    check_gapless(rows)
    for doc_id, text in texts.items():
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]


def test_odd_documents(spark):
    schema = "doc_id long, text string, place string, offset string"
    assert pack_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, "x", "y"), (2, "", "x", "y"), (None, "a b", None, None), (3, "a " * 5000, "x", None),
            (3, "a " * 5000, "x", None), (4, "b " * 2047, None, None)]
    packed = pack_documents(spark.createDataFrame(rows, schema)).collect()
    assert check_gapless(packed) == 6
    assert sorted((str(r.doc_id), r.piece, r.length) for r in packed) == sorted(
        [("1", 0, 1), ("2", 0, 1), ("None", 0, 3), ("4", 0, 2048)] + [("3", 0, 2048), ("3", 1, 2048), ("3", 2, 905)] * 2)
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 3000)], "doc_id long, length long"), ["doc_id"])


@pytest.mark.parametrize("stored", [True, False])
def test_sequences_follow_the_order_of_documents(spark, plain, tmp_path, stored):
    rng = random.Random(7)
    texts = ["word " * int(min(9000, rng.lognormvariate(6, 1.2))) for _ in range(900)] + [None, ""]
    rows = [(i % 500, t, i / 1000, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, position double, place string").repartition(6).sort("position")
    if stored:
        docs.write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    got = sorted(pack_in_order(docs, window=60).collect(), key=lambda r: (r.place, r.piece))
    sequences = check_gapless(got)
    total = sum(r.length for r in got)
    assert sequences < total / 2048 * 1.1
    # Rows come back in order of place; copies of a document have places of their own.
    whole = {}
    for r in got:
        whole.setdefault(r.place, (r.doc_id, []))[1].append(r.ids)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    assert [(d, b"".join(ids)) for d, ids in whole.values()] == [
        (d, np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for d, t, *_ in rows]
    # What stands in later sequences never comes from more than a window before.
    ranks = {place: n for n, place in enumerate(whole)}
    by_sequence = sorted((r.sequence_id, ranks[r.place]) for r in got)
    latest = 0
    for _, rank in by_sequence:
        assert rank > latest - 61
        latest = max(latest, rank)


def test_no_documents_in_order(spark):
    assert pack_in_order(spark.createDataFrame([], "doc_id long, text string")).collect() == []
