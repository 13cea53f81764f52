"""Web archives: round trips, what conditions skip, and archives written elsewhere. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import warc
from eventide.llm.tables import joined_to_groups

SCHEMA = "page_id long, url string, html string, record_type string"
LONG = "<p>é🙂</p>" * 300


@pytest.fixture
def archive(spark, tmp_path):
    def write(rows):
        folder = f"{tmp_path}/archive"
        warc.archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
        return folder
    return write


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, archive):
    rows = [(i, f"http://a.example/{i}", LONG if i % 3 == 0 else f"{i} " * 600 * (i % 2), "clashing") for i in range(40)]
    rows += [(100, None, None, None), (101, "http://b.example/\r\nWARC-Type: revisit", "short", None), (102, "u", "short", None), (103, "v", "x" * 3_000_000, None)]
    folder = archive(rows)
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, folder).collect()}
    expected = {}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        revisits = html == LONG and page_id != 39
        expected[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisits else "response", 39 if revisits else None)
    assert found == expected
    stored = spark.read.format("warc").load(folder)
    assert stored.where(F.col("payload") == F.lit(LONG).cast("binary")).count() == 1


def test_conditions_are_met_before_payloads_are_unpacked(spark, archive, monkeypatch):
    folder = archive([(i, f"http://{'ab'[i % 2]}.example/", f"page {i}", None) for i in range(20)])
    reader = warc.WarcReader(folder, ["record_id", "payload"])
    conditions = [warc.StringStartsWith(("target_uri",), "http://a."), warc.EqualTo(("record_type",), "response"),
                  warc.EqualTo(("payload_length",), 6)]
    assert list(reader.pushFilters(conditions)) == conditions[2:]
    unpacked = []
    monkeypatch.setattr(warc.Rest, "payload", lambda rest, headers, whole: unpacked.append(headers["warc-target-uri"]) or (0, b""))
    assert sum(len(b) for part in reader.partitions() for b in reader.read(part)) == 10
    assert set(unpacked) == {"http://a.example/"}
    found = spark.read.format("warc").load(folder).where("target_uri LIKE 'http://a.%' AND payload_length = 6 AND record_type IN ('response', 'x')")
    assert found.count() == 5


@pytest.mark.parametrize("name, pack", [("other.warc", lambda r: r), ("other.warc.gz", gzip.compress)])
def test_archives_written_elsewhere(spark, tmp_path, name, pack):
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 70000\r\n\r\n" + b"i" * 70_000 + b"\r\n\r\n",
               b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: http://c.example/\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"]
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    warc.register(spark)
    found = spark.read.format("warc").load(str(tmp_path)).select("record_type", "payload_length", F.substring("payload", 1, 5).cast("string"))
    assert sorted(map(tuple, found.collect())) == [("resource", 5, "hello"), ("warcinfo", 70_000, "iiiii")]


def test_empty_tables_repeated_rows_and_pages_without_id(spark, archive):
    assert warc.archived_pages(spark, archive([])).count() == 0
    found = warc.archived_pages(spark, archive([(None, "u", LONG, None), (5, "u", LONG, None), (5, "u", LONG, None)]))
    assert sorted((r.record_type, r.page_id or 0, r.refers_to or 0) for r in found.collect()) == [
        ("response", 5, 0), ("response", 5, 0), ("revisit", 0, 5)]


def test_files_of_a_failed_write_are_not_read(spark, archive):
    folder = archive([(1, "u", "kept", None)])
    writer = warc.WarcWriter(folder, [])
    batch = spark.createDataFrame([("response", b"lost")], "record_type string, payload binary").toArrow().to_batches()
    writer.abort([writer.write(iter(batch))])
    assert spark.read.format("warc").load(folder).count() == 1


def test_large_and_small_groups_join_alike(spark):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 0, i) for i in range(100)], "key int, n int")
    groups = rows.groupBy("key").agg(F.count("*").alias("rows")).where("key <> 3")
    expected = sorted(map(str, rows.join(groups, "key", "left").collect()))
    for broadcast in (1, 4, 1000):
        assert sorted(map(str, joined_to_groups(rows, groups, "key", "rows", broadcast).collect())) == expected
