"""Ids and texts against those of the SentencePiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from searchtally.llm.pieces import PieceVocabulary, decoded, encoded, round_trips, shared_vocabulary
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def vocabulary():
    return shared_vocabulary(PieceVocabulary().path)


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def agree(library, vocabulary, texts):
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert numbers(ids) == want, repr(text)[:200]
        assert vocabulary.decode(ids) == library.decode(want)


def test_texts_of_pieces(library, vocabulary):
    rng = random.Random(1)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    agree(library, vocabulary, ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(20_000)])


def test_texts_of_few_letters(library, vocabulary):
    rng = random.Random(2)
    for letters in ("ab", "=- ", "aeinst", " \n\t", "them ", "▁ x", "é́文字Ω\U0001f600\x00​ ", "0123456789abcdef"):
        agree(library, vocabulary, ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(1500)])


def test_long_and_odd_texts(library, vocabulary):
    agree(library, vocabulary, [None, "", " ", "<s> </s> <unk> <0x41>", "a" * 30_000, " " * 30_001 + "x", "=" * 9_999, "文" * 5000,
                                "word " * 300_000, "".join(random.Random(3).choices("abcdefghij", k=3000))])


def test_any_ids_are_decoded(library, vocabulary):
    rng = random.Random(4)
    for _ in range(3000):
        top = rng.choice([259, 400, library.get_piece_size()])
        ids = [rng.randrange(top) for _ in range(rng.randint(0, 8))]
        assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_documents(spark, library):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = round_trips(docs.withColumnRenamed("lang", "ids")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert numbers(r.ids) == want and r.n_tokens == len(want) and r.decoded == library.decode(want)
    assert round_trips(docs.limit(0)).collect() == []


def test_columns(spark):
    texts = spark.createDataFrame([("a  b",), (None,)], "text string").withColumn("pieces", encoded("text"))
    assert [(r.n, r.back) for r in texts.select(F.col("pieces.n_tokens").alias("n"), decoded("pieces.ids").alias("back")).collect()] == [
        (5, "a  b"), (2, "")]
