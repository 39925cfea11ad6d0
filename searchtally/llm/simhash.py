"""SimHash fingerprints and near-duplicate groups of texts.

A fingerprint has 64 bits.  Two of them that differ in at most ``d`` bits
differ in at most ``d`` bytes, so at least ``8 - d`` of their bytes agree,
position by position.  The index lists fingerprints under the bytes they hold
at given positions.  The entries that a pair shares are tallied, and only pairs
that reach the count guaranteed by that many shared bytes are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.components import connected_components
from searchtally.llm.shared import cut_lineage, hex64
from searchtally.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
# Hashes whose bits are counted at a time, which bounds the memory a long text takes.
HASH_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle is one shingle; one without words, or
    null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, HASH_BLOCK):
        block = hashes[start:start + HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed bigint of the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def index_positions(shared: int) -> list[tuple[int, ...]]:
    """Choices of ``shared - 1`` of a fingerprint's eight bytes, of which any ``shared``
    bytes hold two or more.

    From five bytes on, those whose positions have an odd sum are enough.  Only four
    positions are even and four odd, so at least two of the bytes can be left out to
    give an odd sum.
    """
    choices = list(combinations(range(8), shared - 1))
    return [c for c in choices if sum(c) % 2] if shared >= 5 else choices


def _postings(distinct: DataFrame, shared: int) -> DataFrame:
    """Index entries (fingerprint, mask); each mask covers the bytes of one choice.

    Entries of single bytes would each list one in 256 of all fingerprints.
    """
    masks = [sum(0xFF << 8 * p for p in positions) for positions in index_positions(shared)]
    signed = [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks]
    return distinct.select("fingerprint", F.explode(F.array(*signed)).alias("mask"))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most
    ``max_bits`` bits (0 to 6); ``distinct`` has one column, ``fingerprint``.

    Such a pair shares at least ``n = 8 - max_bits`` bytes, and so at least two of the
    entries for ``n - 1`` bytes each.  A pair that shares just ``n - 1`` bytes meets in a
    single entry at most, as chance meetings mostly do, and its tally drops it.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    entries = _postings(distinct, 8 - max_bits)
    a = entries.select(F.col("fingerprint").alias("a"), F.col("mask").alias("a_mask"))
    # Spark estimates the entries by the fingerprints they come from, which are far fewer, and
    # would gather them in its driver for a broadcast.
    b = entries.select(F.col("fingerprint").alias("b"), F.col("mask").alias("b_mask")).hint("merge")
    # The bytes themselves are part of the fingerprint, so entries are shuffled without them.
    same_entry = (F.col("a_mask") == F.col("b_mask")) & (
        F.col("a").bitwiseAND(F.col("a_mask")) == F.col("b").bitwiseAND(F.col("b_mask")))
    tallied = a.join(b, same_entry).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("met"))
    return tallied.filter((F.col("met") >= 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: (doc_id, fingerprint, component_id).

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  ``fingerprint``
    is a bigint (see :func:`searchtally.llm.shared.hex64`).  Equal fingerprints
    are linked once as a class, never pair by pair.  Null and empty texts have
    fingerprint zero and form a group; a repeated row comes back as often as it
    was given; a null id keeps its row but never names a group that has other
    ids.  Other columns of ``docs`` are left out, and an empty table gives none.
    """
    marked = cut_lineage(docs.select(docs[id_col].alias("doc_id"),
                                     simhash(docs[text_col], shingle_words).alias("fingerprint")))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    # These tables have up to a row for each document, which Spark's driver should not gather for a broadcast.
    grouped = (classes.join(groups.hint("merge"), classes["fingerprint"] == groups["node"], "left")
               .select("fingerprint", "smallest", F.coalesce("component_id", "fingerprint").alias("root")))
    names = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(names.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest id of each
    group stays, with all its columns.  Of several rows with that id, all stay;
    rows without an id stay too, as nothing tells them apart."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", hex64("fingerprint").alias("fingerprint"), "component_id")
