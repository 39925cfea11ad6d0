"""Words of a corpus grouped with their more usual spelling.

Two words are near if one edit, a letter put in, left out or replaced, turns one
into the other.  The vocabulary is sorted, and each word is compared with those
after it by an edit matrix of which only the three diagonals that one edit can
reach are kept.  A word takes over the rows of the letters it shares with the
word before it.  Where the letters so far already need two edits, all words that
begin with them are skipped at once.

One edit leaves the first or the last half of the shorter word as it is.  So the
sorted list is cut into groups by first half, and once more, with all words
spelled backwards, by last half; any near words meet in one of these groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtally.llm.shared import cut_lineage

# In Latin-1, where a letter from U+00C0 to U+00FF is one byte: letters stay, with
# A-Z lower-cased, and all else becomes a space.
LETTERS = bytes(b if b >= 0xC0 or chr(b) in "abcdefghijklmnopqrstuvwxyz" else
                b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for b in range(256))
# Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000
# Words of a group that are compared together; larger groups are dealt into parts.
GROUP_WORDS = 50_000
AFTER_ALL = "\U0010ffff"


def letter_runs(text: str | None) -> list[bytes]:
    """The maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def vocabulary(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the words of all texts with so many letters and occurrences."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()

        def found() -> pd.DataFrame:
            return pd.DataFrame([(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_letters],
                                columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text))
                if len(counts) >= COUNTED_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    return (docs.select(docs[text_col].alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places (i, j), i < j, of the words that one edit separates, in a sorted list
    of different words that all begin with the same letter.

    A row of the matrix holds the edits from a word's first ``d`` letters to the
    first ``d - 1``, ``d`` and ``d + 1`` of the other word.
    """
    shared = [0]
    for before, word in zip(words, words[1:]):
        d, most = 0, min(len(before), len(word))
        while d < most and before[d] == word[d]:
            d += 1
        shared.append(d)
    for i, word in enumerate(words):
        letters, rows, j = word + "\0\0\0\0", [(1, 0, 1)] * (len(word) + 1), i + 1
        while j < len(words):
            other, d = words[j], shared[j]
            del rows[d + 1:]
            fewer, same, more = rows[d]
            for letter in other[d:]:
                last = fewer if letter == letters[d - 1] else fewer + 1
                fewer = last if last <= same else same + 1
                kept = same if letter == letters[d] else same + 1
                same = min(kept, more + 1, fewer + 1)
                more = min(more if letter == letters[d + 1] else more + 1, same + 1)
                d += 1
                if fewer > 1 and same > 1 and more > 1:
                    j = bisect_left(words, other[:d] + AFTER_ALL, j + 1)
                    break
                rows.append((fewer, same, more))
            else:
                apart = len(other) - len(word)
                if -1 <= apart <= 1 and (same, fewer, more)[apart] == 1:
                    yield i, j
                j += 1


def near_words(words: DataFrame, min_letters: int = 5) -> DataFrame:
    """(word, n_near, best): how many words are near to each word that has any, and
    (-n, word) of the one with the largest n; ties go to the smallest word.

    ``words`` has different words of at least ``min_letters`` (2 or more) and n.
    """
    if min_letters < 2:
        raise ValueError("min_letters must be at least 2")
    # A pair whose shorter word has m letters has m // 2 in common, so a word is listed
    # under half its length, and half the length of a word with one letter less.
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.greatest(F.floor((length - 1) / 2), F.lit(min_letters // 2))))
    listed = cut_lineage(
        words.withColumn("half", F.explode(halves.cast("array<int>")))
        .withColumn("spelled", F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("letters")),
                                                 F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("letters")))))
        .select("spelled.backwards", F.expr("left(spelled.letters, half)").alias("start"), "spelled.letters", "n"))
    group = ["backwards", "start"]
    # Every two parts of a large group meet once; there are few such groups, as each has many words.
    large = (listed.groupBy(*group).agg(F.ceil(F.count("*") / GROUP_WORDS).cast("int").alias("parts"))
             .filter("parts > 1"))
    part = F.pmod(F.xxhash64("letters"), F.coalesce("parts", F.lit(1))).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
                           lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    dealt = (listed.join(large, group, "left").withColumn("part", part).withColumn("meeting", F.explode(meetings))
             .select(*group, "meeting.*", "part", "letters", "n"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rows = None, []
        for batch in batches:
            found = []
            for *at, part, letters, n in zip(*(batch[c].tolist() for c in (*group, "low", "high", "part", "letters", "n"))):
                if at != key:
                    found += near_in_group(key, rows)
                    key, rows = at, []
                rows.append((letters, n, part))
            yield pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])
        yield pd.DataFrame(near_in_group(key, rows), columns=["word", "n_near", "near_n", "near"])

    order = [*group, "low", "high"]
    found = (dealt.repartition(*order).sortWithinPartitions(*order, "letters")
             .mapInPandas(compare, "word string, n_near long, near_n long, near string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))


def near_in_group(key: list | None, rows: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str]]:
    """(word, n_near, n, near word) of the pairs that belong to one group of
    :func:`near_words` and to no other."""
    if len(rows) < 2:
        return []
    backwards, start, low, high = key
    half, found = len(start), {}
    for i, j in one_edit_pairs([r[0] for r in rows]):
        (a, a_n, a_part), (b, b_n, b_part) = rows[i], rows[j]
        if min(len(a), len(b)) // 2 != half or {a_part, b_part} != {low, high}:
            continue
        if backwards:
            a, b = a[::-1], b[::-1]
            if a[:half] == b[:half]:
                continue
        for word, near, n in ((a, b, b_n), (b, a, a_n)):
            count, best = found.get(word, (0, (0, "")))
            found[word] = count + 1, min(best, (-n, near))
    return [(word, count, -less, near) for word, (count, (less, near)) in found.items()]


def spelling_forms(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                   times: float = 2) -> DataFrame:
    """The words of all texts, each with its more usual spelling: (word, form, root,
    n, n_near, form_n).

    A word is a maximal run of Latin letters (:func:`letter_runs`) with at least
    ``min_letters`` letters that occurs at least ``min_count`` times: ``n``.
    ``n_near`` counts the words one edit away.  ``form`` is the one of them with the
    largest n, ``form_n``, if that is at least ``times`` the word's own (more than
    once); of equal ones it is the first in code-point order.  ``root`` is where the
    forms lead to in the end, or the word itself.  Null texts have no words,
    repeated rows count as often as they are there, other columns are not used,
    and no texts give no rows.
    """
    if times <= 1:
        raise ValueError("times must be more than 1, or forms could lead round in a circle")
    words = cut_lineage(vocabulary(docs, text_col, min_letters, min_count))
    usual = F.col("best.less") * -1 >= F.col("n") * times
    formed = cut_lineage(words.join(near_words(words, min_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    # Each step goes twice as far along the forms, which grow in n and so end soon.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (formed.join(roots.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
