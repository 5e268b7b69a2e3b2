"""Edge cases of parsing rules, replays and merges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerstream.functions import attribute_event_time, strict_decimal
from ledgerstream.functions.envelopes import envelope_error, json_document
from ledgerstream.operators import graphs, sketches, status, upserts
from ledgerstream.operators.messages import decoded_envelopes
from ledgerstream.schemas import ACCOUNT_ENVELOPES


@pytest.mark.parametrize("text, value", [
    ("0e40", 0), ("1e-99999999999", 0), ("-0.0e99", 0), ("1e30", None), ("4.9e-10", 0), ("6e-10", "0.000000001")])
def test_amounts_with_large_exponents(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(strict_decimal(F.col("t"))).first()[0]
    assert got == (None if value is None else Decimal(value))


@pytest.mark.parametrize("text, hour", [
    ("2024-05-02T00:00:00+19:00", 5), ("2024-05-01T00:00:00-23:30", 23.5), ("2024-05-01T00:00:00+24:00", None)])
def test_offsets_beyond_eighteen_hours(spark, text, hour):
    got = spark.createDataFrame([(text,)], "t string").select(
        F.unix_millis(attribute_event_time(F.col("t")))).first()[0]
    assert got == (None if hour is None else 1714521600000 + hour * 3600000)


@pytest.mark.parametrize("body, error", [
    ('{"message":{"data":"YQ=="}} {}', "bad_json"), ('{"message":{"data":"YQ=="}},{}', "bad_json"),
    ('{"message":{"data":"YQ=="}}', None), (' {"message":{"data":"YQ=="}}\n', None), ("[]", "bad_json"), ("", "bad_json")])
def test_envelope_is_one_object(spark, body, error):
    frame = spark.createDataFrame([(body,)], "body string").withColumn("doc", json_document(F.col("body")))
    assert frame.select(envelope_error(F.col("body"), F.col("doc"))).first()[0] == error


@pytest.mark.parametrize("n", [10, 1000, 100_000])
def test_distinct_accounts_per_day(spark, n):
    rows = spark.range(2 * n).select(F.lit("20240501120000000000").alias("timestamp"),
                                     (F.col("id") % n).cast("string").alias("srcacct"))
    assert sketches.approx_distinct_per_day(rows).first()["est_accounts"] == pytest.approx(n, rel=0.05)


def test_replayed_batch_is_counted_once(spark, scratch):
    """The stream restarts behind a batch that was merged but not committed."""
    import os
    source, checkpoint = f"{scratch}/in", f"{scratch}/checkpoint"
    spark.createDataFrame([("a",)] * 1000, "srcacct string").write.parquet(source)
    start = lambda: sketches.start_heavy_hitter_summary(
        spark.readStream.schema("srcacct string").parquet(source), table="replayed_summary",
        folder=f"{scratch}/table", checkpoint=checkpoint, available_now=True).awaitTermination()
    start()
    for name in os.listdir(f"{checkpoint}/commits"):
        os.remove(f"{checkpoint}/commits/{name}")
    start()
    spark.catalog.refreshTable("replayed_summary")
    assert spark.table("replayed_summary").where("srcacct is null").first()["count"] == 1000


def test_equal_id_keeps_stored_status(spark, scratch):
    rows = lambda action: spark.createDataFrame(
        [("a", "1", action, 1, "STAFF")], "accountnumber string, id string, action string, actionid int, actionby string")
    status.merge_status(rows("CLOSE"), "kept_status", f"{scratch}/status")
    status.merge_status(rows("OPEN"), "kept_status", f"{scratch}/status")
    assert spark.table("kept_status").first()["action"] == "CLOSE"


def test_status_merges_are_folded_when_they_outgrow_the_rest(spark, scratch):
    rows = lambda ids: spark.createDataFrame(
        [(f"{i:020}", f"acct{i % 10}", "OPEN", 1, "x") for i in ids], "id string, accountnumber string, action string, actionid int, actionby string")
    files = lambda: spark.table("folded_status_changes").count()
    status.merge_status(rows(range(10)), "folded_status", f"{scratch}/folded")
    for k, stored in ((11, 11), (12, 12), (1, 13)):
        status.merge_status(rows([k]), "folded_status", f"{scratch}/folded")
        assert files() == stored  # one account changed, one row written
    status.merge_status(rows([]), "folded_status", f"{scratch}/folded")
    expected = [f"{i:020}" for i in (0, 11, 12, *range(3, 10))]
    latest = lambda: [r["last_id"] for r in spark.table("folded_status").orderBy("accountnumber").collect()]
    assert latest() == expected
    status.merge_status(rows(range(20, 30)), "folded_status", f"{scratch}/folded")
    assert files() == 10 and latest() == [f"{i:020}" for i in range(20, 30)]
    status.merge_status(rows([31]), "folded_status", f"{scratch}/folded")
    status.fold_status(spark, "folded_status", f"{scratch}/folded", most=1)
    assert files() == 10 and latest()[1] == f"{31:020}"


def test_null_key_is_replaced(spark, scratch):
    for n in (1, 2):
        upserts.replace_by_key(spark.createDataFrame([(None, n)], "k string, n int"), "null_keys", ["k"],
                               f"{scratch}/keys")
    assert [tuple(r) for r in spark.table("null_keys").collect()] == [(None, 2)]


def test_components_of_hub_and_chain(spark):
    links = [(0, k) for k in range(1, 300)] + [(k, k + 1) for k in range(1000, 1100)] + [(5000, 5000), (7, None)]
    got = dict(map(tuple, graphs.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(300), 0), **dict.fromkeys(range(1000, 1101), 1000), 5000: 5000}


def test_last_value_of_a_repeated_key_counts(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    # made-up envelopes that repeat keys at both levels
    bodies = ['{"message":{"data":"YQ==","data":"Yg=="}}', '{"message":{"data":"YQ=="},"message":{"data":"Yw=="}}',
              '{"x":1,"x":2,"message":{"data":"ZA=="}}', '{"message":{"data":"YQ=="},"message":5}']
    rows = [(str(k), None, None, body) for k, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, ACCOUNT_ENVELOPES)
    found = {r["event_id"]: (r["payload"], r["envelope_error"]) for r in decoded_envelopes(frame).collect()}
    assert found == {"0": ("b", None), "1": ("c", None), "2": ("d", None), "3": (None, "missing_data")}
