"""Document fingerprints by winnowing, in built-in column functions only.

Every run of k words is hashed, and of every w runs that follow each other the
one with the smallest hash is kept, the rightmost if several are smallest.  So
two texts that share k + w - 1 words in a row share a kept hash, with its
position in both.  If w <= k, changing any word but the first or last k - 1
changes the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
WINDOW = 4
# Words are runs of anything but white space; in scripts written without
# spaces (Chinese and Japanese) every character counts as one.
UNSPACED = "[\\u2e80-\\u9fff\\uf900-\\ufaff]"
# A position takes these bits of a number that sorts by hash first.
POSITION = (1 << 31) - 1


def _run(values: str, x: Column, i: Column, length: int) -> list[Column]:
    """``x``, which stands at ``i`` in an array column, and those after it."""
    return [x, *(F.get(values, i + n) for n in range(1, length))]


def with_fingerprint(df: DataFrame, text_col: str, name: str = "fingerprint", words: int = WORDS,
                     window: int = WINDOW) -> DataFrame:
    """``df`` with column ``name``: the fingerprint of a text column, an array of
    (hash, position), where position counts words from 0.

    The whole text is used.  One with fewer words than a run is a single run, and
    one without words, or null, has an empty fingerprint.  A column called
    ``name`` is replaced, as are those of that name with a suffix ``_words``,
    ``_hashes`` or ``_order``; all others are kept.
    """
    if words < 1 or window < 1:
        raise ValueError("words and window must be at least 1")
    found, hashes, order = (f"{name}_{part}" for part in ("words", "hashes", "order"))
    runs = lambda column, length: F.slice(column, F.lit(1), F.greatest(F.size(column) - (length - 1), F.lit(1)))
    # Beyond the end of an array there are nulls, which xxhash64 and least pass over.
    text = F.coalesce(df[text_col], F.lit(""))
    split = F.when(text.rlike(UNSPACED), F.split(text, f"\\s+|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(text, "\\s+"))
    return (df
            .withColumn(found, F.transform(F.array_remove(split, ""), lambda word: F.xxhash64(word)))
            .withColumn(hashes, F.transform(runs(found, words), lambda x, i: F.xxhash64(*_run(found, x, i, words))))
            .withColumn(order, F.transform(hashes, lambda x, i: x.bitwiseAND(F.lit(~POSITION)).bitwiseOR(F.lit(POSITION) - i)))
            .withColumn(order, F.array_distinct(F.transform(
                runs(order, window), lambda x, i: F.least(*_run(order, x, i, window)) if window > 1 else x)))
            .withColumn(name, F.transform(order, lambda x: F.struct(
                F.get(hashes, _position(x)).alias("hash"), _position(x).alias("position"))))
            .drop(found, hashes, order))


def _position(ordered: Column) -> Column:
    return (F.lit(POSITION) - ordered.bitwiseAND(F.lit(POSITION))).cast("int")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the hashes of two fingerprints that both hold, from 0 to 1; two
    empty fingerprints are alike."""
    a, b = (F.col(c)["hash"] if isinstance(c, str) else c["hash"] for c in (a, b))
    shared, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(shared / either)


def fingerprint_digest(fingerprint: Column | str) -> Column:
    """A fingerprint as a short string: equal for equal fingerprints."""
    return F.sha2(F.to_json(fingerprint), 256)
