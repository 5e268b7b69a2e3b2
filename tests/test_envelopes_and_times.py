"""Envelope unwrapping, strict base64, event times and field-0 times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstream.functions import attribute_event_time, field0_date, field0_instant, utc_date, utc_hour
from ledgerstream.operators import messages

UTC = dt.timezone.utc


@pytest.mark.parametrize("body, payload, error", [
    ('{"message":{"data":"YQ=="},"subscription":"s"}', "a", None),
    ('{"message":{"data":"YQ"}}', "a", None),
    ('{"message":{"data":"YWI="}}', "ab", None),
    ('{"message":{"data":"Wm/Dqw=="}}', "Zoë", None),
    ('{"message":{"data":"/w=="}}', "�", None),
    ('{"message":{"data":""}}', "", None),
    ('{"message":{"attributes":[1,2],"data":"YQ=="}}', "a", None),
    ('{\n  "message": {\n    "data": "YQ=="\n  }\n}', "a", None),
    ('{"message":{"data":"YQ==","deliveryAttempt":3}}', "a", None),
    ('{"message":{"data":"YW Jj"}}', None, "bad_base64"),
    ('{"message":{"data":"YQ="}}', None, "bad_base64"),
    ('{"message":{"data":"Y"}}', None, "bad_base64"),
    ('{"message":{"data":"!!!!"}}', None, "bad_base64"),
    ('{"message":{"data":"YQ-_"}}', None, "bad_base64"),
    ('{"message":{"data":"YWJj\\nZA=="}}', None, "bad_base64"),
    ('{"Message":{"data":"YQ=="}}', None, "missing_data"),
    ('{"message":{"Data":"YQ=="}}', None, "missing_data"),
    ('{"message":{"data":5}}', None, "missing_data"),
    ('{"message":{"data":null}}', None, "missing_data"),
    ('{"message":"YQ=="}', None, "missing_data"),
    ("{}", None, "missing_data"),
    (None, None, "missing_data"),
    ("{bad", None, "bad_json"),
    ('{"message":{"data":"YQ=="}', None, "bad_json"),
    ("[1, 2]", None, "bad_json"),
    ("null", None, "bad_json"),
    ("", None, "bad_json"),
])
def test_envelope_decoding(spark, body, payload, error):
    df = spark.createDataFrame([("e", body)], "event_id string, body string")
    row = messages.decoded_envelopes(df).first()
    assert row["envelope_error"] == error
    assert row["payload"] == payload


def test_unwrap_keeps_ids_and_text(spark):
    body = '{"message":{"data":"","messageId":"42","publishTime":"2026-03-02T07:48:59.729Z"}}'
    df = spark.createDataFrame([("e", body), ("f", "{bad")], "event_id string, body string")
    rows = {r["event_id"]: r for r in messages.unwrap_envelopes(df).collect()}
    assert rows["e"]["data"] == "" and rows["e"]["error"] is None
    assert rows["e"]["message_id"] == "42"
    assert rows["e"]["publish_time"] == "2026-03-02T07:48:59.729Z"
    assert rows["f"]["error"] == "bad_json" and rows["f"]["message_id"] is None


def test_empty_payload_gives_one_short_line(spark):
    df = spark.createDataFrame([("e", '{"message":{"data":""}}')], "event_id string, body string")
    lines = messages.account_lines(df).collect()
    assert [(r["line_no"], r["message"]) for r in lines] == [(0, "")]


@pytest.mark.parametrize("value, expected", [
    ("1665878406358", dt.datetime(2022, 10, 16, 0, 0, 6, 358000, tzinfo=UTC)),
    ("2022-10-16T01:00:06.358410123+01:00", dt.datetime(2022, 10, 16, 0, 0, 6, 358000, tzinfo=UTC)),
    ("2022-10-16T00:00:06Z", dt.datetime(2022, 10, 16, 0, 0, 6, tzinfo=UTC)),
    ("2022-10-15T19:00:06.5-05:00", dt.datetime(2022, 10, 16, 0, 0, 6, 500000, tzinfo=UTC)),
    ("0", dt.datetime(1970, 1, 1, tzinfo=UTC)),
    ("20221016000006358410", None),
    ("2022-10-16", None),
    ("123.0", None),
    ("2022-10-16 00:00:06Z", None),
    ("2022-10-16T00:00:06", None),
    (" 1665878406358", None),
    (None, None),
])
def test_attribute_event_time(spark, value, expected):
    got = spark.createDataFrame([(value,)], "v string") \
        .select(attribute_event_time(F.col("v")).alias("t")).first()["t"]
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=None) == expected.astimezone(UTC).replace(tzinfo=None)


def test_event_time_from_attribute_list(spark):
    df = spark.createDataFrame(
        [("m1", [("Timestamp", "1665878406358")]), ("m2", [("origin", "x"), ("timestamp", "1000")]),
         ("m3", [])],
        "message_id string, attributes array<struct<key:string,value:string>>")
    rows = {r["message_id"]: r["event_time"] for r in messages.with_event_time(df).collect()}
    assert rows["m1"] is None and rows["m3"] is None
    assert rows["m2"] == dt.datetime(1970, 1, 1, 0, 0, 1)


@pytest.mark.parametrize("text, expected", [
    ("20221016000006358410", dt.datetime(2022, 10, 16, 0, 0, 6, 358410)),
    ("20240229235959999999", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("20230229000000000000", None),
    ("20221016240000000000", None),
    ("20221016006000000000", None),
    ("2022101600000635841", None),
    ("202210160000063584100", None),
    ("2022101600000635841a", None),
    (None, None),
])
def test_field0_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string") \
        .select(field0_instant(F.col("v")).alias("t")).first()["t"]
    assert got == expected


def test_field0_and_utc_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.createDataFrame([("20221016010000000000",)], "v string").select(
            field0_date(F.col("v")).alias("d"),
            utc_date(field0_instant(F.col("v"))).alias("u"),
            F.unix_micros(field0_instant(F.col("v"))).alias("us"),
            F.unix_micros(utc_hour(field0_instant(F.col("v")))).alias("hour_us"),
        ).first()
        assert row["hour_us"] == 1665882000000000
        assert row["d"] == dt.date(2022, 10, 16)
        assert row["u"] == dt.date(2022, 10, 16)
        assert row["us"] == 1665882000000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_time_from_attribute_map(spark, tiny_dir):
    from ledgerstream.schemas import TRANSFER_MESSAGES
    from ledgerstream.sources import TableSet, topics
    raw = TableSet(tiny_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)
    from_list = messages.with_event_time(raw).select("message_id", "event_time")
    from_map = messages.with_event_time(topics.read_transfer_messages(raw)).select("message_id", "event_time")
    assert sorted(map(tuple, from_list.collect())) == sorted(map(tuple, from_map.collect()))
    assert from_map.where("event_time IS NOT NULL").count() > 0
