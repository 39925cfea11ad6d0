"""Training order: a permutation, and an exact round trip through the shards."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from searchtally.llm.tokens import WordTokenizer
from searchtally.llm.training_order import permute, read_training_order, token_sequences, write_training_order
from searchtally.session import run_dir
from tests.conftest import data_dir


@pytest.mark.parametrize("size", [1, 2, 3, 17, 256, 1000, 65_537])
def test_permutation(size):
    order = permute(np.arange(size), size, 7)
    assert sorted(order.tolist()) == list(range(size))
    assert size < 100 or (order.tolist() != permute(np.arange(size), size, 8).tolist()
                          and abs(np.corrcoef(np.arange(size), order)[0, 1]) < 0.2)


def test_round_trip(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").repartition(3, "doc_id")
    folder = run_dir(spark, "order")
    where = write_training_order(token_sequences(docs, tokens=64), folder, shard_records=50).collect()
    got = {r.slot: bytes(r.ids) for r in read_training_order(spark, folder, 0, 64, 50).collect()}
    assert sorted(got) == sorted(r.slot for r in where) == list(range(len(where)))
    for r in where:
        assert len(got[r.slot]) == 128 and zlib.crc32(got[r.slot]) == r.ids_crc32
        assert (r.shard, r.byte_offset) == (r.slot // 50, r.slot % 50 * 129)
    later = {r.slot: bytes(r.ids) for r in read_training_order(spark, folder, 777, 64, 50).collect()}
    assert later == {s: ids for s, ids in got.items() if s >= 777}
    tokenizer = WordTokenizer()
    tokens = sorted(t for r in docs.collect() for t in np.frombuffer(tokenizer.encode(r.text), "<u4").tolist())
    assert sorted(t for ids in got.values() for t in np.frombuffer(ids, "<u2").tolist() if t) == [t for t in tokens if t]


def test_odd_documents(spark):
    schema = "doc_id long, text string, ids string, slot string"
    empty = write_training_order(token_sequences(spark.createDataFrame([], schema)), run_dir(spark, "order"))
    assert empty.collect() == []
    rows = [(1, None, "x", None), (None, "a b", None, None), (2, "", None, None), (2, "", None, None), (3, "c " * 9000, None, None)]
    where = write_training_order(token_sequences(spark.createDataFrame(rows, schema).coalesce(1)), run_dir(spark, "order")).collect()
    assert len(where) == 5 and sorted(map(str, {d for r in where for d in r.doc_ids})) == ["1", "2", "3", "None"]
