"""Decoding topic payloads: the rules on made-up messages, and a brute-force check."""

import datetime as dt

import pytest

from tests.brute import decode
from viewstream.functions.payload import VALID
from viewstream.schemas import MESSAGE_SCHEMA
from viewstream.sinks.topic import to_messages
from viewstream.sources.topic import split_messages
from viewstream.tables import read_table

# Made-up payloads for the test, some deliberately malformed.
CASES = [
    (b'{"user_id":7,"postcode":"AB1 2CD","timestamp":"2026-04-02 10:00:00","webpage":"p"}', VALID),
    (b'{"webpage":"p","timestamp":"2026-04-02 10:00:00.1","postcode":"x","user_id":"7","extra":[1,2]}', VALID),
    (b'{\n  "user_id": 1234.0,\n  "postcode": "",\n  "timestamp": "2026-04-02 10:00:00.123456789",\n  "webpage": ""\n}', VALID),
    (b'{"user_id":7,"postcode":"A\\u00a0B","timestamp":"2026-04-02 10:00:00","webpage":"\xc3\xa9"}', VALID),
    (None, "undecodable"),
    (b"", "undecodable"),
    (b'{"user_id":7,"postcode":"x"', "undecodable"),
    (b"\xff\xfe{}", "undecodable"),
    (b"[1,2]", "undecodable"),
    (b'"text"', "undecodable"),
    (b'{"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_missing"),
    (b'{"user_id":null,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_missing"),
    (b'{"user_id":"seven","postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":2147483648,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":1.5,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":true,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":1,"timestamp":"2026-04-02 10:00:00","webpage":"p"}', "postcode_missing"),
    (b'{"user_id":1,"postcode":5,"timestamp":"2026-04-02 10:00:00","webpage":"p"}', "postcode_invalid"),
    (b'{"user_id":1,"postcode":"x","webpage":"p"}', "timestamp_missing"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-02-30 10:00:00","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02T10:00:00Z","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00+01:00","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 24:00:00","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:60","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":1,"postcode":"x","timestamp":"0000-01-01 00:00:00","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2024-02-29 23:59:59.9999","webpage":"p"}', VALID),
    (b'{"user_id":"7.00000000001","postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":-2147483648,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', VALID),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00"}', "webpage_missing"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"} garbage', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}{"a":1}', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}}', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"},{"a":1}', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"},"end"', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"},"end"] trailing', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"},5]', "undecodable"),
    (b'{"user_id":1,"user_id":2,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "undecodable"),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}\n', VALID),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00\\n","webpage":"p"}', "timestamp_invalid"),
    (b'{"user_id":"1\\n","postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":1e-30,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":7.0000000000000000001,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', "user_id_invalid"),
    (b'{"user_id":7e0,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":"p"}', VALID),
    (b'{"user_id":1,"postcode":"x","timestamp":"2026-04-02 10:00:00","webpage":{"a":1}}', "webpage_invalid"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc), v) for i, (v, _) in enumerate(CASES)]
    return {r.msg_offset: r for r in split_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(decoded, i):
    assert decoded[i].reason == CASES[i][1]
    assert decode(CASES[i][0])[0] == CASES[i][1]


def test_valid_fields(decoded):
    r = decoded[2]
    assert (r.user_id, r.postcode, r.webpage) == (1234, "", "")
    assert r.timestamp == dt.datetime(2026, 4, 2, 10, 0, 0, 123000)
    assert decoded[3].postcode == "A B" and decoded[3].webpage == "é"


def test_matches_brute_force_over_topic(spark, sf001):
    rows = split_messages(read_table(spark, sf001, "view_messages")).collect()
    for r in rows:
        reason, fields = decode(r.value)
        assert reason == r.reason, (r.value, reason, r.reason)
        if fields:
            got_ts = r.timestamp.replace(tzinfo=dt.timezone.utc)
            assert (fields["user_id"], fields["postcode"], fields["webpage"], fields["timestamp"]) == (
                r.user_id, r.postcode, r.webpage, got_ts)


def test_encoded_messages_decode_back(spark, sf001):
    archive = read_table(spark, sf001, "view_archive").where("timestamp IS NOT NULL")
    msgs = to_messages(archive).selectExpr("0 AS topic_partition", "CAST(0 AS BIGINT) AS msg_offset",
                                           "CAST(NULL AS TIMESTAMP) AS log_time", "CAST(value AS BINARY) AS value")
    back = split_messages(msgs)
    assert back.where(f"reason != '{VALID}'").count() == 0
    a = archive.selectExpr("user_id", "postcode", "timestamp", "webpage").exceptAll(
        back.selectExpr("user_id", "postcode", "timestamp", "webpage"))
    assert a.count() == 0
