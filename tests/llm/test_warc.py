"""Web archives: round trip, shared payloads, and opening lines of records inside payloads."""

import hashlib

import pytest

from roadpulse.llm.warc import MAGIC, read_archive, write_archive


def fake(payload, length=None):
    """A record inside a page, made up to mislead the reader."""
    return f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n{payload}\r\n\r\n"


@pytest.mark.parametrize("split, compression", [("300b", "none"), ("128m", "gzip")])
def test_round_trip(spark, scratch, split, compression):
    long = "<p>é" * 60
    pages = [(1, "http://a/é", long), (2, None, long), (3, "u\r\nX: y", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
             (7, "u", f"a{MAGIC}b"), (8, "u", f"x{fake('one')}{fake('two')}tail"), (9, "u", fake("three")[:-4]), (10, "u", MAGIC), (11, "u", fake("z", 4)),
             (12, "u", f"{long}{MAGIC}{long}"), (13, "u", f"{long}{MAGIC}{long}"), (14, "u", "\r\n\r\n")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest").coalesce(2), f"{scratch}/warc", compression=compression)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {int(r.record_id): (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archive(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {2: "1", 13: "12"}
    assert got == {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in first else "response", first.get(i))
                   for i, _, h in pages}


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0
