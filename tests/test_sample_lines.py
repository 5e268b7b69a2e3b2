"""Documented sample lines and two-line sample messages of both feeds."""

from __future__ import annotations

from decimal import Decimal

from ledgerstream.operators import messages, records

TRANSFER_LINE = ("20221016000006358410,203.172.77.210,SCHEDULE,GB63IOEE41708907941843,"
                 "GB65TBIT49649150943375,691.42,Sara Anderson")
ACCOUNT_LINE = ("20200812040801981475,195.174.170.81,UPDATE,GB25BZMX47593824219489,4,"
                "Emily Blair,STAFF")


def test_transfer_line(spark):
    df = spark.createDataFrame([(TRANSFER_LINE,)], "message string")
    row = records.transfer_rows(records.parse_transfers(df)).first().asDict()
    assert row == {
        "timestamp": "20221016000006358410", "ipaddr": "203.172.77.210", "action": "SCHEDULE",
        "srcacct": "GB63IOEE41708907941843", "destacct": "GB65TBIT49649150943375",
        "amount": Decimal("691.42"), "customername": "Sara Anderson",
    }


def test_account_line(spark):
    df = spark.createDataFrame([(ACCOUNT_LINE,)], "message string")
    row = records.account_rows(records.parse_account_activity(df)).first().asDict()
    assert row == {
        "id": "20200812040801981475", "ipaddress": "195.174.170.81", "action": "UPDATE",
        "accountnumber": "GB25BZMX47593824219489", "actionid": 4, "name": "Emily Blair",
        "actionby": "STAFF",
    }


def test_transfer_sample_message(spark):
    payload = TRANSFER_LINE + "\n" + TRANSFER_LINE.replace("691.42", "691.44") + "\n\n"
    df = spark.createDataFrame([("m1", payload)], "message_id string, payload string")
    lines = messages.transfer_lines(df)
    typed = records.transfer_rows(records.parse_transfers(lines))
    assert lines.count() == 2
    assert sorted(r["amount"] for r in typed.collect()) == [Decimal("691.42"), Decimal("691.44")]


def test_account_sample_message(spark):
    import base64
    payload = ACCOUNT_LINE.replace(",4,", ",8,") + "\n" + ACCOUNT_LINE.replace(",4,", ",9,")
    body = '{"message":{"data":"%s","messageId":"1"}}' % base64.b64encode(payload.encode()).decode()
    df = spark.createDataFrame([("e1", body)], "event_id string, body string")
    lines = messages.account_lines(df)
    typed = records.account_rows(records.parse_account_activity(lines))
    assert lines.count() == 2
    assert sorted(r["actionid"] for r in typed.collect()) == [8, 9]
