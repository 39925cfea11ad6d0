"""Property checks of the text expressions on generated strings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from searchtally.functions.text import normalize_delimiters, split_fields, strip_brackets
from tests.test_records import java_split

# Characters that matter to the log format, plus a few that must pass through.
ALPHABET = st.sampled_from(list(",\t []a\r　é😀 "))
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)
PROPS = settings(max_examples=15, deadline=None,
                 suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROPS
@given(LINES)
def test_split_is_the_jvm_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r.f for r in df.select(split_fields("value").alias("f")).collect()]
    assert got == [java_split(s) for s in lines]


@PROPS
@given(LINES)
def test_normalize_laws(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r.v for r in df.select(normalize_delimiters("value").alias("v")).collect()]
    for before, after in zip(lines, got):
        assert len(after) == len(before)
        assert "\t" not in after and " " not in after
        assert after == before.replace("\t", ",").replace(" ", ",")


@PROPS
@given(LINES)
def test_strip_brackets_removes_only_brackets(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = [r.v for r in df.select(strip_brackets("value").alias("v")).collect()]
    assert got == [s.replace("[", "").replace("]", "") for s in lines]
