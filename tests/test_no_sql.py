"""Jobs without a SQL statement of their result, checked against brute-force
versions, exact round trips and error bounds."""

from __future__ import annotations

import os
import urllib.parse

import pyarrow.parquet as pq
import pytest

from searchtally.plans import archive, logs, streams
from tests.conftest import data_dir


def gbk_by_rule(raw: bytes) -> str:
    """Decode GBK left to right: ASCII bytes as themselves, a lead byte with a
    fit trail byte as the pair's character (U+FFFD if unassigned), any other
    byte as one U+FFFD."""
    out, i = [], 0
    while i < len(raw):
        b = raw[i]
        if b < 0x80:
            out.append(chr(b))
            i += 1
        elif 0x81 <= b <= 0xFE and i + 1 < len(raw) and (
                0x40 <= raw[i + 1] <= 0x7E or 0x80 <= raw[i + 1] <= 0xFE):
            try:
                out.append(raw[i:i + 2].decode("gbk"))
            except UnicodeDecodeError:
                out.append("�")
            i += 2
        else:
            out.append("�")
            i += 1
    return "".join(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_transcode_matches_rule_decoder(spark, scale):
    base = data_dir(scale)
    got = {(r.path, r.line_no): r.value for r in logs.transcoded_legacy_lines(spark, base).collect()}
    table = pq.read_table(os.path.join(base, "legacy_log_bytes.parquet")).to_pylist()
    want = {(r["path"], r["line_no"]): gbk_by_rule(r["raw"]) for r in table}
    assert got.keys() == want.keys()
    # Pairs the GBK tables disagree on: Python's codec leaves them undefined
    # while the JVM maps them into the private use area; either is accepted.
    private = {cp: "\ufffd" for cp in range(0xE000, 0xF900)}
    differing = [k for k in want if got[k] != want[k] and got[k].translate(private) != want[k]]
    assert not differing, differing[:3]


def test_merge_feeds_keeps_every_line(spark, small_base):
    merged = logs.merged_feeds(spark, small_base)
    lines = pq.read_table(os.path.join(small_base, "search_log.parquet")).to_pylist()
    legacy = logs.transcoded_legacy_lines(spark, small_base).collect()
    got = sorted((r.source, r.position, r.value) for r in merged.collect())
    want = sorted([(r["host"], r["line_no"], r["value"]) for r in lines]
                  + [(r.path, r.line_no, r.value) for r in legacy])
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_row_count_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = archive.archive_row_count(spark, base).first()["count"]
    approx = archive.approx_archive_row_count(spark, base).first()["approx_count"]
    assert abs(approx - exact) <= 0.05 * exact


def test_cleaned_files_round_trip(spark, small_base, tmp_path):
    out = str(tmp_path / "cleaned")
    cleaned = logs.log_file_cleaning(spark, small_base, out)
    want: dict[str, list] = {}
    for r in sorted(cleaned.collect(), key=lambda r: (r.file_name, r.line_no)):
        want.setdefault(r.file_name, []).append(r.value)
    got: dict[str, list] = {}
    for folder in sorted(os.listdir(out)):
        if not folder.startswith("file_name="):
            continue
        name = urllib.parse.unquote(folder[len("file_name="):])
        parts = sorted(p for p in os.listdir(os.path.join(out, folder)) if p.startswith("part-"))
        text = "".join(open(os.path.join(out, folder, p), encoding="utf-8", newline="").read()
                       for p in parts)
        got[name] = text.split("\n")[:-1]
    assert got == want


def test_custom_record_map_matches_python(spark, small_base):
    got = sorted((r.word, r.one) for r in streams.custom_record_map(spark, small_base).collect())
    msgs = pq.read_table(os.path.join(small_base, "topic_messages.parquet")).to_pylist()
    want = []
    for m in msgs:
        if m["topic"] != "wordfeed" or m["value"] is None:
            continue
        want += [(w["word"], 1) for w in streams.pairs_from_line({"value": m["value"].decode()})]
    assert got == sorted(want)


@pytest.mark.parametrize("kind", ["uuid", "random", "timestamp", "nano"])
def test_surrogate_keys_cover_valid_records(spark, small_base, kind):
    keyed = logs.surrogate_key_records(spark, small_base, kind=kind)
    valid = logs.valid_weblog_records(spark, small_base).count()
    assert keyed.count() == valid
    assert keyed.select("id").distinct().count() == valid
