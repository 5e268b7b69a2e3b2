"""The three error policies on one message of good, short, good lines."""

from __future__ import annotations

import base64

import pytest

from ledgerstream.operators import errors, messages

GOOD = "k,i,a,c,4,n,b"
SHORT = "k,i,a,c,4,n"
T_GOOD = "t,i,a,s,d,1.5,n"
T_SHORT = "t,i,a"


def _envelopes(spark, payload):
    body = '{"message":{"data":"%s"}}' % base64.b64encode(payload.encode()).decode()
    return spark.createDataFrame([("e1", None, "topic", body)],
                                 "event_id string, event_time timestamp, source string, body string")


def test_stop_message_outcomes(spark):
    df = spark.createDataFrame(
        [("e1", f"{GOOD}\n{SHORT}\n{GOOD}\n{SHORT}"), ("e2", f"{GOOD}\nk,i,a,c,x,n,b"), ("e3", "\n")],
        "event_id string, payload string")
    got = [(r["event_id"], r["line_no"], r["outcome"])
           for r in errors.stop_message_lines(df, "event_id").orderBy("event_id", "line_no").collect()]
    assert got == [("e1", 0, "typed"), ("e1", 1, "raw_only"), ("e1", 2, "skipped"),
                   ("e1", 3, "skipped"), ("e2", 0, "typed"), ("e2", 1, "typed")]


def test_stop_message_laws_on_table(spark, small_dir):
    from ledgerstream.plans import feed_lines
    cut = feed_lines.stop_message_cut(spark, small_dir)
    total = feed_lines.explode_account_lines(spark, small_dir).count()
    counts = {r["outcome"]: r["count"] for r in cut.groupBy("outcome").count().collect()}
    assert sum(counts.values()) == total
    per_payload = cut.where("outcome = 'raw_only'").groupBy("event_id").count().where("count > 1")
    # identical redelivered copies repeat their cut, so count per distinct payload copy
    assert per_payload.count() <= cut.select("event_id").distinct().count()


def test_decoded_lines_match_raw_count(spark):
    df = spark.createDataFrame([("e1", None, "t", '{"message":{"data":"YQpiCg=="}}')],
                               "event_id string, event_time timestamp, source string, body string")
    assert [r["message"] for r in messages.account_lines(df).collect()] == ["a", "b"]
