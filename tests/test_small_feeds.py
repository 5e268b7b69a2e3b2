"""Reports over a small feed whose results are written out here."""

from __future__ import annotations

import base64
import json

import pytest

from ledgerstream.operators.scoring import score_transfers
from ledgerstream.plans import analyses, feed_lines
from ledgerstream.schemas import ACCOUNT_ENVELOPES, RAW_LINES, TRANSFER_ACTIVITIES, TRANSFER_MESSAGES
from ledgerstream.streaming import windows

# Made-up lines in the feeds' formats.
SENT = "20221016000006358410,203.0.113.7,SCHEDULE,GB63AAAA41708907941843,GB65BBBB49649150943375,691.42,Sara Anderson"
DONE = "20200812040801981475,198.51.100.1,UPDATE,GB25CCCC47593824219489,4,Emily Blair,STAFF"


def _envelope(payload: str) -> str:
    return json.dumps({"message": {"data": base64.b64encode(payload.encode()).decode()}})


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feed"))
    bad_amount, bad_id = SENT.replace("691.42", "n/a"), DONE.replace(",4,", ",x,")
    tables = {
        "transfer_messages": (TRANSFER_MESSAGES, [
            ("m1", None, None, [], f"{SENT}\n{bad_amount}\n\n{SENT}\n"), ("m2", None, None, [], "\n"), ("m3", None, None, [], "a,b")]),
        "account_envelopes": (ACCOUNT_ENVELOPES, [
            *[("e1", None, None, _envelope(f"{DONE}\n{bad_id}\nshort\n"))] * 2, ("e2", None, None, "{bad"), ("e3", None, None, None),
            ("e4", None, None, '{"message":{"data":"!!!!"}}'), ("e5", None, None, _envelope("\n"))]),
        "transfer_raw": (RAW_LINES, [(SENT,), (bad_amount,), ("",), (None,)]),
        "account_raw": (RAW_LINES, [(DONE,), (bad_id,), ("a,b,c",)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_account_counts(spark, feed):
    assert _rows(analyses.reconcile_account_counts(spark, feed)) == [
        ("e1", 2, None, 3, 2, 1, 1), ("e2", 1, "bad_json", 0, 0, 0, 0), ("e3", 1, "missing_data", 0, 0, 0, 0),
        ("e4", 1, "bad_base64", 0, 0, 0, 0), ("e5", 1, None, 0, 0, 0, 0)]


def test_reject_counts(spark, feed):
    assert _rows(analyses.reject_counts_by_reason(spark, feed)) == [
        ("account", "bad_action_id", "warning", 2), ("account", "bad_base64", "error", 1), ("account", "bad_json", "error", 1),
        ("account", "missing_data", "error", 1), ("account", "too_few_fields", "error", 2),
        ("transfer", "bad_amount", "error", 1), ("transfer", "too_few_fields", "error", 2)]


def test_rejects_of_the_archives(spark, feed):
    found = feed_lines.raw_archive_rejects(spark, feed).select("feed", "reason", "severity", "input")
    assert _rows(found) == sorted([
        ("transfer", "bad_amount", "error", SENT.replace("691.42", "n/a")), ("transfer", "too_few_fields", "error", ""),
        ("transfer", "too_few_fields", "error", None), ("account", "bad_action_id", "warning", DONE.replace(",4,", ",x,")),
        ("account", "too_few_fields", "error", "a,b,c")], key=str)


def test_scores_of_transfers(spark):
    rows = [("t", "", "SEND", "a", to, amount, "") for to, amount in (("x", 10), ("x", 10), ("x", 10), ("y", 50))]
    rows.append(("t", "", "SEND", "b", "x", 7, ""))
    found = score_transfers(spark.createDataFrame(rows, "timestamp string, ipaddr string, action string, srcacct string, "
                                                  "destacct string, amount int, customername string"))
    spread = 300 ** 0.5  # of 10, 10, 10 and 50 around 20
    scores = {(r["srcacct"], r["destacct"]): (r["amount_zscore"], r["destination_share"], r["score"]) for r in found.collect()}
    assert scores["a", "x"] == pytest.approx((-10 / spread, 0.75, 10 / spread + 0.25))
    assert scores["a", "y"] == pytest.approx((30 / spread, 0.25, 30 / spread + 0.75))
    assert scores["b", "x"] == (0, 1, 0) and TRANSFER_ACTIVITIES.fieldNames() == found.columns[:7]


@pytest.mark.parametrize("counts, topic, schema, whole", [
    (windows.transfers_per_window_stream, "transfer_messages", TRANSFER_MESSAGES, "payload"),
    (windows.actions_per_window_stream, "account_envelopes", ACCOUNT_ENVELOPES, "body")])
def test_windows_do_not_shuffle_payloads(spark, feed, counts, topic, schema, whole):
    stored = spark.read.schema(schema).parquet(f"{feed}/{topic}.parquet")  # batch and stream have one plan
    plan = counts(stored)._jdf.queryExecution().executedPlan().toString()
    above_exchange = plan[:plan.rindex("Exchange hashpartitioning")]
    assert "Exchange" in above_exchange and f"{whole}#" not in above_exchange
