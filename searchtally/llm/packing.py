"""Packing tokenised documents into sequences of fixed capacity.

Minimum bin slack: for one sequence after another, a subset-sum search over the
lengths still available finds the fullest combination that fits, which is then
taken away.  Pieces of equal length are alike, so the search runs on how many
pieces there are of each length, a table no longer than the capacity, and a
combination is taken as many times at once as its lengths last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.shared import cut_lineage, running_total
from searchtally.llm.tokens import WordTokenizer
from searchtally.sources.tables import read_table

CAPACITY = 2048
# Stands after the ids of each document.
END_OF_DOCUMENT = 0
# Pieces that are packed together where sequences follow an order.
WINDOW = 5000
# What a sequence number is made of there: the part and row of a window's first
# document, and the sequence in the window.
PART_BITS, ROW_BITS, PIECE_BITS = 19, 24, 20
SPARK_FILE = re.compile(r"/part-\d+-[^/]*-c000\.[^/]*$")


def token_pieces(text: Column | str, capacity: int = CAPACITY, tokenizer_path: str | None = None,
                 with_ids: bool = True) -> Column:
    """A text column's token ids, ended by :data:`END_OF_DOCUMENT`, as an array of
    (piece, start, length, ids_crc32, ids): one piece, or several where a text has
    more than ``capacity`` ids.  ``ids`` holds little-endian unsigned 32-bit
    numbers, or null if only their checksum is wanted.  A null or empty text has
    the end mark alone."""
    tokenizer = WordTokenizer(tokenizer_path)
    end, width = END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>")
    def pieces(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            ids = tokenizer.encode(text) + end
            out.append([{"piece": n, "start": at // 4, "length": len(part) // 4, "ids_crc32": crc32(part),
                         "ids": part if with_ids else None}
                        for n, at in enumerate(range(0, len(ids), width)) for part in [ids[at:at + width]]])
        return pd.Series(out)

    return pieces(text)


def fullest_combination(available: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths (with how often each) that fill ``capacity`` best.

    The longest available piece is always taken, so that no length is left to
    the end; the rest fills what remains.  Bit ``n`` of a bitset says that some
    choice of the lengths seen so far adds up to ``n``; longer ones come first.
    """
    longest = max(available)
    room = capacity - longest
    steps, reached, every = [], 1, (1 << room + 1) - 1
    for length in sorted(available, reverse=True):
        left = min(available[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not reached >> room:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= reached << length * times & every
            left, times = left - times, times * 2
        if reached >> room:
            break
    chosen, total = {longest: 1}, reached.bit_length() - 1
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def fill_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """(how many sequences, their lengths with how often each) for all pieces."""
    available, filled = {n: c for n, c in counts.items() if c}, []
    while available:
        chosen = fullest_combination(available, capacity)
        repeats = min(available[n] // uses for n, uses in chosen.items())
        filled.append((repeats, chosen))
        for n, uses in chosen.items():
            available[n] -= repeats * uses
            if not available[n]:
                del available[n]
    return filled


def _places(filled: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces a sequence, first offset):
    where the pieces of a length, numbered from 0, go from that rank on."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for repeats, chosen in filled:
        offset = 0
        for length, uses in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), sequence, uses, offset))
            used[length] = used.get(length, 0) + repeats * uses
            offset += length * uses
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence holds each piece, and
    where; a sequence's pieces follow each other without gaps from 0.

    All other columns are kept, apart from earlier ones of these two names and of
    the helper ``place``.  ``order`` names columns that tell pieces apart; equal
    rows are packed one by one like others.  Lengths must be from 1 to
    ``capacity``; others, nulls included, are an error.  No pieces give no rows.
    """
    stored = cut_lineage(pieces.drop("sequence_id", "offset", "place", "rank", "one").withColumn("one", F.lit(1)))
    counts = {r[0]: r[1] for r in stored.groupBy(length_col).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    places = _places(fill_sequences(counts, capacity))
    keys = (places[:, 0] << 48) + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, sequence, uses, offset = places[keys.searchsorted((length << 48) + rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // uses,
                             "offset": offset + (rank - first) % uses * length})

    ranked = running_total(stored, length_col, "one", order, "rank")
    return (ranked.withColumn("place", place(length_col, "rank"))
            .select(*[c for c in stored.columns if c != "one"], "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, tokenizer_path: str | None = None, with_ids: bool = True) -> DataFrame:
    """Each document's tokens and where they go: (doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, ids), one row per piece.  A sequence is the
    ``ids`` of its pieces, joined by offset.  Without ``with_ids`` that column is
    left out, and ``ids_crc32`` still checks them.  Other columns of ``docs`` are
    left out."""
    pieces = docs.select(docs[id_col].alias("doc_id"),
                         F.explode(token_pieces(docs[text_col], capacity, tokenizer_path, with_ids)).alias("part"))
    columns, order = ["doc_id", "part.piece", "part.start", "part.length", "part.ids_crc32"], ["doc_id", "piece", "ids_crc32"]
    if not with_ids:
        return pack(pieces.select(*columns), order, capacity=capacity)
    # Only numbers are sorted to find the places; the ids are moved once, to join them.
    stored = cut_lineage(pieces.select(*columns, "part.ids", F.monotonically_increasing_id().alias("row")))
    return pack(stored.drop("ids"), order, capacity=capacity).join(stored.select("row", "ids"), "row").drop("row")


def _stored_order(docs: DataFrame) -> tuple[Column, Column]:
    """The number of the part that holds each row, and the row's place in it: as Spark
    wrote them, if ``docs`` is a table just read, or else as ``docs`` has them."""
    files = docs.inputFiles()
    if files and all(map(SPARK_FILE.search, files)):
        stored = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long"), F.col("_metadata.row_index")
        try:
            docs.select(*stored)
            return stored
        except AnalysisException:
            pass  # ``docs`` was made from the files by more than reading them
    number = F.monotonically_increasing_id()
    return F.shiftright(number, 33), number.bitwiseAND(F.lit((1 << 33) - 1))


def pack_in_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                  tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Sequences that follow the order of ``docs``, such as a training order: (doc_id,
    piece, start, length, ids_crc32, sequence_id, offset, ids, place), as
    :func:`pack_documents` has them.

    ``place`` grows with a row's place in ``docs`` and tells copies apart, and
    ``sequence_id`` grows with the place of what a sequence holds.  Only about
    ``window`` pieces that follow each other are packed together, by the task that
    reads them, so nothing is shuffled and little is held.  Null texts have the end
    mark alone, other columns are left out, and no documents give no rows.
    """
    tokenizer, end, width = WordTokenizer(tokenizer_path), END_OF_DOCUMENT.to_bytes(4, "little"), 4 * capacity
    part, row = _stored_order(docs)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), part.alias("part"), row.alias("row"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def packed(waiting: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        """The pieces (doc_id, piece, ids, place) of one window."""
        by_length: dict[int, list[int]] = {}
        for at, (_, _, ids, _) in enumerate(waiting):
            by_length.setdefault(len(ids) // 4, []).append(at)
        sequences = []
        for repeats, chosen in fill_sequences({n: len(ats) for n, ats in by_length.items()}, capacity):
            sequences += [[by_length[n].pop(0) for n, uses in chosen.items() for _ in range(uses)] for _ in range(repeats)]
        # The sequence whose documents came first is the first; ids leave room for all pieces of a document.
        sequences.sort(key=lambda held: sum(held) / len(held))
        order, sequence_ids, offsets = [], [], []
        for number, held in enumerate(sequences):
            offset = 0
            for at in held:
                order.append(at)
                sequence_ids.append((waiting[0][3] << PIECE_BITS) + number)
                offsets.append(offset)
                offset += len(waiting[at][2]) // 4
        doc_ids, numbers, ids, places = zip(*map(waiting.__getitem__, order))
        return pa.record_batch({
            "doc_id": pa.array(doc_ids, id_type), "piece": pa.array(numbers, pa.int32()),
            "start": pa.array([n * capacity for n in numbers], pa.int64()), "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids_crc32": pa.array(map(crc32, ids), pa.int64()), "sequence_id": pa.array(sequence_ids, pa.int64()),
            "offset": pa.array(offsets, pa.int64()), "ids": pa.array(ids, pa.binary()), "place": pa.array(places, pa.int64())})

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, before = [], None
        for batch in batches:
            for doc_id, text, part, row in zip(*(batch[c] for c in ("doc_id", "text", "part", "row"))):
                part, row = part.as_py(), row.as_py()
                if part >> PART_BITS or row >> ROW_BITS:
                    raise ValueError("too many parts, or rows in a part, to number their sequences")
                if waiting and (part != before or len(waiting) >= window):
                    yield packed(waiting, batch["doc_id"].type)
                    waiting = []
                before, ids = part, tokenizer.encode(text.as_py()) + end
                waiting += [(doc_id.as_py(), n, ids[at:at + width], (part << ROW_BITS) + row)
                            for n, at in enumerate(range(0, len(ids), width))]
        if waiting:
            yield packed(waiting, batch["doc_id"].type)

    return rows.mapInArrow(pack_windows, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                         "sequence_id long, offset long, ids binary, place long")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where all documents go in sequences of 2048 tokens, with checksums of the ids."""
    return pack_documents(read_table(spark, base, "documents"), with_ids=False)
