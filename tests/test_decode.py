"""Decoders: every message becomes a typed ping or a reject with the first failing reason."""

import datetime as dt

from roadpulse.operators.decode import (
    decode_epoch,
    decode_flagged,
    decode_plain,
    distinct_messages,
    filter_field_count,
    key_counts,
)
from tests.helpers import feed_rows, rows_by


def test_plain_layout_reasons(spark):
    # Made-up messages, some deliberately malformed.
    lines = ["1,2026-03-02 10:00:00,116.40,39.90",        # ok
             "1,2026-3-2 9:5:7,116.40,39.90\r\n",          # ok: unpadded, CRLF removed
             "1,2026-03-02 10:00:00,116.40",               # three fields
             "1,2026-03-02 10:00:00,116.40,39.90,",        # trailing comma adds a field
             "1,2026-02-30 10:00:00,116.40,39.90",         # impossible date
             "1,2026-03-02 10:00:00,NaN,39.90",            # non-finite coordinate
             "1,not-a-time,abc,39.90",                     # time is checked first
             None,                                         # tombstone: empty line
             "   ",                                        # blank line
             " 030077,2026-03-02 10:00:00, 1e2 ,0"]        # id kept as written, coordinate trimmed
    got = rows_by(decode_plain(feed_rows(spark, lines)), "offset")
    assert [got[i]["reason"] for i in range(10)] == [
        None, None, "field_count", "field_count", "timestamp", "coordinate", "timestamp",
        "field_count", "field_count", None]
    assert got[1]["ts"] == dt.datetime(2026, 3, 2, 9, 5, 7)
    assert got[9]["taxi_id"] == " 030077" and got[9]["longitude"] == 100.0 and got[9]["latitude"] == 0.0
    assert got[2]["taxi_id"] is None and got[2]["ts"] is None and got[2]["partition"] == 0


def test_flagged_layout_flags_and_extras(spark):
    # Made-up messages, some deliberately malformed.
    lines = ["1,2026-03-02 08:00:00,116.40,39.90,false,true",
             "1,2026-03-02 08:00:00.25,116.40,39.90,TRUE,True",
             "1,2026-03-02 08:00:00,116.40,39.90,1,0",          # '1' is not true
             "1,2026-03-02 08:00:00,116.40,39.90,false,true,x", # extra field ignored
             "1,2026-03-02 08:00:00,116.40,39.90,false,true,,,",  # trailing empties dropped
             "1,2026-03-02 08:00:00,116.40,39.90,false",         # five fields
             "1,2026-03-02 08:00:00,116.40,39.90,,true",         # empty start flag is false
             b"1,2026-03-02 08:00:00,116.40,\xff39.90,true,false"]  # made-up corrupt byte
    got = rows_by(decode_flagged(feed_rows(spark, lines)), "offset")
    assert [(got[i]["is_starting"], got[i]["is_ending"], got[i]["reason"]) for i in range(8)] == [
        (False, True, None), (True, True, None), (False, False, None), (False, True, None),
        (False, True, None), (None, None, "field_count"), (False, True, None), (None, None, "coordinate")]
    assert got[1]["ts"] == dt.datetime(2026, 3, 2, 8, 0, 0, 250000)


def test_epoch_layout_order_of_checks(spark):
    # Made-up messages, some deliberately malformed.
    lines = ["1,1201964400000,39.90,116.40,1,0",
             "1,1201965600000,39.92,116.40,12.5",      # five fields
             "1,1201965600000,39.92,116.40,true,false",  # flags are not integers
             "1,12019656e5,39.92,116.40,0,1",          # not an integer
             "1,1201965600000,north,116.40,true,1",    # coordinate before flag
             "1,1201964400,39.90,116.40,2,-1"]         # seconds still decode; non-zero is true
    got = rows_by(decode_epoch(feed_rows(spark, lines)), "offset")
    assert [got[i]["reason"] for i in range(6)] == [None, "field_count", "flag", "timestamp", "coordinate", None]
    assert got[0]["ts"] == dt.datetime(2008, 2, 2, 15, 0) and got[0]["longitude"] == 116.4
    assert got[0]["latitude"] == 39.9 and got[0]["is_starting"] and not got[0]["is_ending"]
    assert got[5]["ts"].year == 1970 and got[5]["is_starting"] and got[5]["is_ending"]


def test_copies_count_once_and_retries_twice(spark):
    line = "7,2026-03-02 10:00:00,1.0,2.0"  # made up for the test
    feed = feed_rows(spark, [(line, 0, 5, 0), (line, 0, 5, 0), (line, 1, 9, 3), (None, 0, 6, 1)])
    assert distinct_messages(feed).count() == 3
    counts = rows_by(key_counts(feed), "taxi_key")
    assert counts == {"7": {"taxi_key": "7", "messages": 2}}
    kept = filter_field_count(distinct_messages(feed)).collect()
    assert sorted((r["partition"], r["offset"]) for r in kept) == [(0, 5), (1, 9)]


def test_every_message_is_decoded_or_rejected(spark, data_dir):
    from roadpulse.sources.feeds import read_feed
    feed = read_feed(spark, f"{data_dir}/odd/flagged_feed.parquet")
    decoded = decode_flagged(distinct_messages(feed))
    assert decoded.count() == distinct_messages(feed).count()
    assert decoded.filter("(reason is null) = (taxi_id is null)").count() == 0


def test_repeated_messages_keep_topics_apart(spark):
    from pyspark.sql import DataFrame

    from roadpulse.operators.quality import repeated_messages
    line = "7,2026-03-02 10:00:00,1.0,2.0"  # made up for the test
    a = feed_rows(spark, [(line, 0, 5, 0), (line, 0, 6, 1)], topic="a")
    b = feed_rows(spark, [(line, 0, 5, 0)], topic="b")
    got = {r["topic"]: r["copies"] for r in repeated_messages(DataFrame.unionByName(a, b)).collect()}
    assert got == {"a": 2}
