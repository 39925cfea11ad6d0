"""Sessions and rising searches on rows made up for their borders."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter

import pytest

from searchtally.plans import common, searches
from tests.conftest import normalize

START = dt.datetime(2026, 6, 1, 9, 59)
RECORDS = "userid string, titleName string, timestamp timestamp"


@pytest.mark.parametrize("job, sql", [(searches.search_sessions, searches.SEARCH_SESSIONS_SQL),
                                      (searches.rising_searches, searches.RISING_SEARCHES_SQL),
                                      (searches.related_searches, searches.RELATED_SEARCHES_SQL)])
def test_jobs(spark, small_base, duck_small, job, sql):
    got = normalize(job(spark, small_base).collect())
    assert got == normalize(duck_small.execute(sql).fetchall()) and got


def plain_sessions(rows):
    out = []
    for user in {r[0] for r in rows}:
        last = None
        for _, title, time in sorted((r for r in rows if r[0] == user), key=lambda r: r[2]):
            if last is None or time - last > dt.timedelta(minutes=30):
                out.append([user, time, time, 0, set()])
            last = time
            out[-1][2], out[-1][3] = time, out[-1][3] + 1
            out[-1][4].add(title)
    return sorted((*s[:4], len(s[4])) for s in out)


def test_sessions(spark):
    rng = random.Random(1)
    exactly, more = dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1)
    rows = [("edge", "a", START), ("edge", "b", START + exactly), ("edge", "a", START + exactly * 2), ("edge", "c", START + exactly * 2 + more),
            ("", "a", START), ("", "a", START)]
    # A crawler without a break, and people with breaks of all lengths.
    rows += [("crawler", f"t{i % 50}", START + dt.timedelta(minutes=i)) for i in range(900)]
    for user in "xyz":
        time = START
        for _ in range(200):
            time += dt.timedelta(seconds=rng.choice([0, 5, 600, 1799, 1800, 1801, 7200, 90_000]))
            rows.append((user, rng.choice("abc"), time))
    rng.shuffle(rows)
    got = searches.sessions(spark.createDataFrame(rows, RECORDS)).collect()
    assert sorted(map(tuple, got)) == plain_sessions(rows)
    assert searches.sessions(spark.createDataFrame([], RECORDS)).collect() == []


def test_rising(spark):
    days = {"steady": [1] * 9, "news": [0] * 7 + [3, 1], "b": [0] * 7 + [1, 0], "a": [0] * 7 + [1, 0], "gone": [5] * 7 + [0, 0]}
    rows = [("u", title, START + dt.timedelta(days=day)) for title, counts in days.items() for day, n in enumerate(counts) for _ in range(n)]
    got = [tuple(r) for r in searches.rising(spark.createDataFrame(rows, RECORDS), top=2).orderBy("day", "rank").collect()]
    first = dt.date(2026, 6, 8)
    assert got == [(first, 1, "news", 3, 0, 3.0), (first, 2, "a", 1, 0, 1.0),
                   (first + dt.timedelta(days=1), 1, "news", 1, 3, 4 / 7)]


def test_merged_spellings(spark):
    spellings = ["ＡＢＣ", "abc ", "Abc", "Abc", "é", "e\u0301", " \u3000", "", "a\u2003\t b", "A B", "a\x1cb", "ß"]
    rows = spark.createDataFrame([(s,) for s in spellings], "spelling string")
    got = {r.form: (r["count"], r.spellings, r.titleName) for r in searches.merge_spellings(rows).collect()}
    assert got == {"abc": (4, 3, "Abc"), "é": (2, 2, "e\u0301"), "": (2, 2, ""), "a b": (2, 2, "A B"), "a\x1cb": (1, 1, "a\x1cb"),
                   "ß": (1, 1, "ß")}


def test_spellings_of_all_lines(spark, small_base):
    counts = Counter()
    for line in common.log_lines(spark, small_base).collect():
        parts = line.value.rstrip("\t").split("\t")
        if len(parts) >= 5:
            counts[parts[2].replace("[", "").replace("]", "")] += 1
    forms = {}
    for spelling, n in counts.items():
        form = " ".join(unicodedata.normalize("NFKC", spelling).lower().split())
        forms.setdefault(form, []).append((-n, spelling.encode(), spelling))
    want = {form: (-sum(f[0] for f in found), len(found), min(found)[2]) for form, found in forms.items()}
    got = {r.form: (r["count"], r.spellings, r.titleName) for r in searches.merged_spelling_counts(spark, small_base).collect()}
    assert got == want and len(want) < len(counts)


def test_related(spark):
    rows, offset = [], 0
    # The third step of each user is exactly 30 minutes long and crosses a slice of time; the last one is too long.
    for user, titles in {"one": "ababc", "two": "abbcd", "three": "adbca"}.items():
        for title, minute in zip(titles, (0, 0, 5, 35, 66), strict=True):
            rows.append((user, title, START + dt.timedelta(minutes=minute), 0, offset))
            offset += 1
    records = spark.createDataFrame(rows[::-1], RECORDS + ", partition int, offset long")
    got = sorted(tuple(r) for r in searches.related(records, top=2).collect())
    assert got == [("a", 1, "b", 2), ("a", 2, "d", 1), ("b", 1, "c", 2), ("b", 2, "a", 1), ("d", 1, "b", 1)]
    assert searches.related(records.limit(0)).collect() == []
