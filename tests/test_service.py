"""The search service: the same stores for any batches, restarts and repeated batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from searchtally.plans import common, streams
from searchtally.streaming import service as service_module
from searchtally.streaming.service import SearchService
from tests.conftest import normalize
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def wanted(duck_small):
    return normalize(duck_small.execute(streams.SEARCH_SERVICE_JOB_SQL).fetchall())


def add_files(lines, folder, part, parts=4):
    """Store one of several parts of the log files in a host's folder, as a file each."""
    chosen = lines.filter(F.pmod(F.hash("file_name"), F.lit(parts)) == part)
    for host in ("a", "b"):
        (chosen.filter((F.col("host") == lines.first().host) == (host == "a")).coalesce(1)
         .write.parquet(f"{folder}/{host}/part-{part}"))


def forget_last_commit(service):
    """Take back the last batch's commit, as if its queries had been killed before it."""
    for name in ("delivery", "serving"):
        commits = f"{service.root}/checkpoints/{name}/commits"
        last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
        os.remove(f"{commits}/{last}")
        crc = f"{commits}/.{last}.crc"
        if os.path.exists(crc):
            os.remove(crc)


def test_whole_job(spark, small_base, wanted):
    assert normalize(streams.search_service_job(spark, small_base).collect()) == wanted


def test_stores_are_read_only_for_what_is_asked(spark, small_base, tmp_path, monkeypatch):
    read = []

    def write_batch(df, root, batch_id):
        read.extend(df.inputFiles())
        df.write.parquet(f"{root}/batch_id={batch_id}")

    monkeypatch.setattr(service_module, "write_batch", write_batch)
    service = SearchService(str(tmp_path / "service"))
    lines = common.log_lines(spark, small_base)
    lines = lines.union(lines.limit(1).withColumn("value", F.lit(None).cast("string"))).withColumn("raw_value", F.col("value"))
    service.deliver(lines, 0)
    assert not [f for f in read if str(tmp_path) in f]
    assert service.lines_received(spark).select("count").collect() == [(lines.count(),)]
    text = plan_text(service.titles(spark))
    assert "searchname:string" in text and "cliurl" not in text


def test_archive_of_one_batch_is_not_resolved_again(spark, small_base, tmp_path):
    service = SearchService(str(tmp_path / "service"))
    lines = common.log_lines(spark, small_base).withColumn("raw_value", F.col("value"))
    lines = lines.withColumn("value", F.translate("value", "\t ", ",,"))
    service.deliver(lines, 0)
    one = service.archive(spark)
    assert "Exchange" not in plan_text(one)
    first = normalize(one.collect())
    assert len({r[0] for r in first}) == len(first) > 0
    # Of a repeated id, the record of the later day wins, whichever batch comes last.
    later = lines.limit(20).withColumn("value", F.regexp_replace("value", "[^,]+$", "new"))
    service.deliver(later.withColumn("file_name", F.lit("2999-01-01.log")), 1)
    service.deliver(lines.withColumn("file_name", F.lit("1999-01-01.log")), 2)
    both = service.archive(spark)
    assert "Exchange" in plan_text(both)
    assert {r.id for r in both.collect()} == {r[0] for r in first} and both.count() == len(first)
    assert both.filter("cliurl = 'new'").count() > 0
