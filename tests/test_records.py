"""Edge cases of the record operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchtally.functions.text import (
    decode_charset,
    normalize_delimiters,
    split_fields,
    strip_brackets,
)
from searchtally.operators.archive import key_collisions, latest_per_key
from searchtally.operators.counts import ingest_counter, search_term_counts, title_counts
from searchtally.operators.joins import join_by_key
from searchtally.operators.records import (
    parse_weblogs,
    split_by_arity,
    to_cells,
    tokenize,
    with_row_key,
    with_surrogate_key,
)


def java_split(text, sep=","):
    """The JVM's String.split with no limit: trailing empty fields dropped."""
    if text is None:
        return None
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return [""] if text == "" else parts


LINES = ["t,u,[q],1,2,x", "t,u,[q],1,2,x,,", "t,u,,1,2,x", "t,u,[a,b],1,2,x",
         't,u,"a,b",1,2,x', "t,u,[q],1,2,", "", ",,,,,", None, ",a,,b,", "a", ",", ",,x"]


def test_split_matches_jvm_split(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "value string")
    got = [r.f for r in df.select(split_fields("value").alias("f")).collect()]
    assert got == [java_split(s) for s in LINES]


def test_split_agrees_on_all_short_strings(spark):
    alphabet = ["a", ",", "\n"]
    strings = [""]
    frontier = [""]
    for _ in range(5):
        frontier = [s + c for s in frontier for c in alphabet]
        strings += frontier
    df = spark.createDataFrame([(s,) for s in strings], "value string")
    got = [r.f for r in df.select(split_fields("value").alias("f")).collect()]
    assert got == [java_split(s) for s in strings]


def test_count_path_and_archive_path_acceptance(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i int, value string")
    counted = {r.i for r in parse_weblogs(df, keep=["i"]).collect()}
    valid, rejected = split_by_arity(df, keep=["i"])
    valid_ids = {r.i for r in valid.collect()}
    rejected_ids = {r.i for r in rejected.collect()}
    assert counted == {0, 1, 2, 3, 4}
    assert valid_ids == {0, 1, 2}
    assert valid_ids | rejected_ids == set(range(len(LINES)))
    assert not valid_ids & rejected_ids
    null_row = [r for r in rejected.collect() if r.i == LINES.index(None)][0]
    assert null_row.n_fields is None


def test_normalize_keeps_length_and_other_spaces(spark):
    text = "a\tb  c　d e\r"
    df = spark.createDataFrame([(text,), ("",), (None,)], "value string")
    got = [r.v for r in df.select(normalize_delimiters("value").alias("v")).collect()]
    assert got == ["a,b,,c　d e\r", "", None]


def test_strip_brackets_everywhere(spark):
    df = spark.createDataFrame([("[a[b]c]",), ("x",), (None,)], "v string")
    assert [r.t for r in df.select(strip_brackets("v").alias("t")).collect()] == ["abc", "x", None]


def test_gbk_decoding(spark):
    rows = [(bytearray(b"\xd0\xc2\xce\xc5"),), (bytearray(b"\x80a\xff"),),
            (bytearray(b"\xd0 x"),), (bytearray(b"ab\xd0"),)]
    df = spark.createDataFrame(rows, "raw binary")
    got = [r.v for r in df.select(decode_charset("raw", "GBK").alias("v")).collect()]
    assert got == ["新闻", "�a�", "� x", "ab�"]


def test_tokenize_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([(" a  b ",), ("   ",), ("",), (None,), ("Tab\tx",)], "value string")
    got = [r.value for r in tokenize(df).collect()]
    assert got == ["", "a", "", "b", "", "Tab\tx"]
    pos = tokenize(df, with_position=True).collect()
    assert [r.position for r in pos][:4] == [0, 1, 2, 3]


def test_term_and_title_counts(spark):
    df = spark.createDataFrame([("[a]",), ("[a]",), ("a",)], "searchname string")
    assert sorted(map(tuple, search_term_counts(df).collect())) == [("[a]", 2), ("a", 1)]
    assert [tuple(r) for r in title_counts(df).collect()] == [("a", 3)]


def test_ingest_counter_can_be_turned_off(spark):
    df = spark.createDataFrame([("x",), ("",), ("x",)], "value string")
    assert [tuple(r) for r in ingest_counter(df).collect()] == [("incRow", "iCol", 3)]
    assert ingest_counter(df, column="").count() == 0


def test_latest_per_key_uses_total_order(spark):
    df = spark.createDataFrame(
        [("k", 1, "old"), ("k", 2, "new"), ("j", 5, "only")], "id string, seq int, v string")
    got = sorted(map(tuple, latest_per_key(df, "id", ["seq"], ["v"]).collect()))
    assert got == [("j", "only"), ("k", "new")]


def test_row_key_collisions(spark):
    rec = spark.createDataFrame(
        [("10:00:00", "u1", "[a]", "1", "1", "x"), ("10:00:00", "u1", "[a]", "1", "1", "x"),
         ("10:00:00", "u1", "[b]", "1", "1", "y"), ("11:00:00", "u1", "[a]", "1", "1", "x")],
        "datetime string, userid string, searchname string, retorder string, "
        "cliorder string, cliurl string")
    keyed = with_row_key(rec)
    got = [tuple(r) for r in key_collisions(keyed).collect()]
    assert got == [("u1-10:00:00", 3, 2)]


def test_cells_round_trip_to_records(spark):
    rec = spark.createDataFrame([("t", "u", "[a]", "1", "2", "x", 7)],
                                "datetime string, userid string, searchname string, "
                                "retorder string, cliorder string, cliurl string, seq int")
    cells = to_cells(with_row_key(rec), carry=["seq"])
    assert cells.count() == 6
    back = cells.groupBy("id").pivot("qualifier").agg(F.max_by("value", "seq")).collect()[0]
    assert (back.datetime, back.searchname, back.cliurl) == ("t", "[a]", "x")


@pytest.mark.parametrize("kind", ["uuid", "random", "timestamp", "nano"])
def test_surrogate_keys_are_distinct(spark, kind):
    df = spark.range(5000).repartition(7)
    keyed = with_surrogate_key(df, "p-", kind)
    assert keyed.select("id").distinct().count() == 5000
    first = keyed.select("id").first().id
    assert first.startswith("p-")
    if kind == "uuid":
        assert len(first) == 2 + 36 and first[2:] == first[2:].lower()


def test_join_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id int, name string")
    right = spark.createDataFrame([(1, 90), (1, 91), (3, 70)], "id int, score int")
    rows = join_by_key(left, right, "id").collect()
    assert len(rows) == 4 and {r.id for r in rows} == {1}


def test_user_maps_over_pandas_and_arrow(spark):
    import pyarrow as pa
    import pyarrow.compute as pc

    from searchtally.operators.user import map_arrow_batches, map_records

    df = spark.createDataFrame([("a b",), ("",), (None,)], "value string")

    def words(rec):
        return [{"w": w} for w in (rec["value"] or "").split(" ") if rec["value"]]

    assert sorted(r.w for r in map_records(df, words, "w string").collect()) == ["a", "b"]

    def upper(batch):
        return pa.RecordBatch.from_arrays([pc.utf8_upper(batch.column(0))], names=["value"])

    got = [r.value for r in map_arrow_batches(df, upper, "value string").collect()]
    assert got == ["A B", "", None]


def test_offset_gaps_across_bitmap_buckets(spark):
    from searchtally.operators.offsets import offset_gaps

    offsets = [0, 1, 1, 5, 32767, 32768, 32769, 32769, 70000]
    rows = [("t", 0, o) for o in offsets] + [("t", 1, 7)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(df).collect())
    distinct = len(set(offsets))
    assert got == [("t", 0, 0, 70000, len(offsets), 70001 - distinct), ("t", 1, 7, 7, 1, 0)]


def test_top_n_per_group_matches_a_full_sort(spark):
    import random

    from searchtally.operators.counts import top_n_per_group

    rng = random.Random(7)
    # One group holds most rows, as a busy day would; counts repeat to force ties.
    rows = [("big" if i % 4 else f"g{i % 3}", f"t{i}", rng.randint(1, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, t string, count bigint")
    got = sorted(tuple(r) for r in top_n_per_group(df, "g", "t", 5, spread=8).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, t, c) for i, (_, t, c) in enumerate(ranked)]
    assert got == sorted(want)


def test_offset_checks_match_a_python_model(spark):
    import random

    from searchtally.operators.offsets import offset_gaps, retry_duplicates

    rng = random.Random(5)
    rows = []
    for part in range(3):
        offset = rng.randint(0, 40000)
        for _ in range(300):
            offset += rng.choice([1, 1, 1, 2, 40000])
            key = rng.choice([None, b"k"])
            value = rng.choice([None, b"v1", b"v2"])
            rows.append((key, value, "t", part, offset))
            if rng.random() < 0.2:
                rows.append((key, value, "t", part, offset + 1))
                offset += 1
    df = spark.createDataFrame(
        [(k, v, t, p, o) for k, v, t, p, o in rows],
        "key binary, value binary, topic string, partition int, offset bigint")
    by_pos = {(p, o): (k, v) for k, v, _, p, o in rows}
    want_dups = sorted(("t", p, o, v.decode()) for (p, o), (k, v) in by_pos.items()
                       if v is not None and by_pos.get((p, o - 1)) == (k, v))
    got_dups = sorted(tuple(r) for r in retry_duplicates(df).collect())
    assert got_dups == want_dups
    want_gaps = []
    for part in range(3):
        offs = [o for _, _, _, p, o in rows if p == part]
        want_gaps.append(("t", part, min(offs), max(offs), len(offs),
                          max(offs) - min(offs) + 1 - len(set(offs))))
    assert sorted(tuple(r) for r in offset_gaps(df).collect()) == sorted(want_gaps)
