"""Token sequences on disk in training order.

Documents become sequences of equal length, numbered without gaps.  A keyed
Feistel permutation gives each number its slot in training order, without any
table of the order: numbers that it sends beyond the last slot are sent on until
they fall inside.  Sequences are dealt by ranges of slots and written as shards
of fixed-size records, so that a reader finds any slot by arithmetic, reads on
from there in order, and can stop and resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.packing import END_OF_DOCUMENT
from searchtally.llm.tokens import WordTokenizer
from searchtally.session import run_dir
from searchtally.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARD_RECORDS = 4096
ROUNDS = 6
# Spark ends each record with a line feed, which is the last byte of the stride.
RECORD_END = 1


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, fixed by ``key``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low, out = np.uint64((1 << half) - 1), numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> np.uint64(half), out[outside] & low
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32)) & low
        out[outside] = left << np.uint64(half) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokens: int = SEQUENCE_TOKENS,
                    tokenizer_path: str | None = None) -> DataFrame:
    """Documents' ids strung together, an end mark after each, and cut into
    sequences: (ids, doc_ids).  ``ids`` holds little-endian unsigned 16-bit
    numbers, ``doc_ids`` whose tokens they are.  The last sequence of each
    partition is filled up with end marks.  A null text has the end mark alone."""
    tokenizer, width = WordTokenizer(tokenizer_path), 2 * tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, owners = b"", []
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(np.frombuffer(tokenizer.encode(text), "<u4"), END_OF_DOCUMENT)
                if ids.max() > 0xFFFF:
                    raise ValueError("the tokenizer has ids that 16 bits can't hold")
                kept += ids.astype("<u2").tobytes()
                owners.append(None if pd.isna(doc_id) else int(doc_id))
                at = 0
                while len(kept) - at >= width:
                    rows.append((kept[at:at + width], owners))
                    at += width
                    owners = owners[-1:] if len(kept) > at else []
                kept = kept[at:]
            yield pd.DataFrame(rows, columns=["ids", "doc_ids"])
        if kept:
            yield pd.DataFrame([(kept.ljust(width, b"\0"), owners)], columns=["ids", "doc_ids"])

    return (docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
            .mapInPandas(cut, "ids binary, doc_ids array<long>"))


def write_training_order(sequences: DataFrame, folder: str, key: int = 0, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Write ``sequences`` in training order under a new ``folder``; returns where
    each went: (slot, shard, byte_offset, doc_ids, ids_crc32).

    Shard ``n`` is the one file in ``folder/shards/shard=n`` and holds slots from
    ``n * shard_records`` on.  ``sequences`` has ids, all of equal size, and
    doc_ids; it is stored once, so numbers stay the same whatever is read again.
    """
    spark = sequences.sparkSession
    # The rows' places within their partitions, which are then counted.
    (sequences.withColumn("place", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{folder}/sequences"))
    stored = spark.read.parquet(f"{folder}/sequences")
    inside = (1 << 33) - 1
    counts = dict(stored.groupBy(F.shiftright("place", 33)).count().collect())
    starts = np.cumsum([0, *(counts.get(p, 0) for p in range(max(counts, default=0) + 1))])

    @F.pandas_udf("long")
    def slots(places: pd.Series) -> pd.Series:
        places = places.to_numpy()
        return pd.Series(permute(starts[places >> 33] + (places & inside), int(starts[-1]), key))

    placed = stored.withColumn("slot", slots("place")).withColumn("shard", F.floor(F.col("slot") / shard_records))
    (placed.select("shard", "slot", F.col("ids").cast("string").alias("value"))
     .repartitionByRange("shard").sortWithinPartitions("shard", "slot").select("shard", "value")
     .write.partitionBy("shard").text(f"{folder}/shards"))
    stride = F.length("ids") + RECORD_END
    return placed.select("slot", "shard", ((F.col("slot") % shard_records) * stride).alias("byte_offset"), "doc_ids",
                         F.crc32("ids").alias("ids_crc32"))


def read_training_order(spark: SparkSession, folder: str, first_slot: int = 0, tokens: int = SEQUENCE_TOKENS,
                        shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Sequences from ``first_slot`` on: (slot, ids), from the shards alone.
    Earlier shards are not opened."""
    stride = 2 * tokens + RECORD_END

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                first = shard * shard_records
                yield pd.DataFrame([(first + at // stride, content[at:at + stride - RECORD_END])
                                    for at in range(max(0, first_slot - first) * stride, len(content), stride)],
                                   columns=["slot", "ids"])

    files = spark.read.format("binaryFile").load(f"{folder}/shards").filter(F.col("shard") >= first_slot // shard_records)
    return files.select(F.col("shard").cast("long"), "content").mapInPandas(records, "slot long, ids binary")


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """All documents written in training order, and where each sequence went."""
    sequences = token_sequences(read_table(spark, base, "documents"))
    return write_training_order(sequences, run_dir(spark, "training-order"))
