"""Generated inputs checked against a plain-Python statement of the rules.

Each example builds one DataFrame of many generated values, so that Spark
runs once per example.
"""

from __future__ import annotations

import base64
import binascii
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerstream.functions import split_lines
from ledgerstream.operators import messages, records

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
LIMIT = Decimal(10) ** 29


def lines_of(payload: str) -> list[str]:
    pieces = payload.split("\n")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    if pieces == [""] and payload != "":
        return []
    return pieces


def fields_of(line: str) -> list[str]:
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def amount_of(text: str):
    if not DECIMAL.fullmatch(text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < LIMIT else None


def action_id_of(text: str):
    if not INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


FIELD_CHARS = st.sampled_from(list("0123456789.,eE+- a\r\"é٣"))
field = st.one_of(
    st.text(FIELD_CHARS, max_size=6),
    st.decimals(allow_nan=False, allow_infinity=False, min_value=-10**6, max_value=10**6).map(str),
    st.integers(-2**33, 2**33).map(str),
)
line = st.one_of(
    st.lists(field, min_size=0, max_size=9).map(",".join),
    st.text(FIELD_CHARS, max_size=30),
)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(st.lists(st.text(st.sampled_from(list("ab,\r\n")), max_size=12), min_size=1, max_size=40))
def test_lines_match_rule(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    got = {r["i"]: r["lines"] for r in df.select("i", split_lines(F.col("p")).alias("lines")).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == lines_of(p), repr(p)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_transfer_fields_match_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no int, message string")
    got = {r["line_no"]: r for r in records.parse_transfers(df).collect()}
    for i, text in enumerate(texts):
        row, parts = got[i], fields_of(text)
        if len(parts) < 7:
            assert row["error"] == "too_few_fields", repr(text)
            continue
        amount = amount_of(parts[5])
        assert row["error"] == (None if amount is not None else "bad_amount"), repr(text)
        assert row["amount"] == amount, repr(text)
        assert [row[c] for c in ["timestamp", "ipaddr", "action", "srcacct", "destacct",
                                 "customername"]] == parts[:5] + [parts[6]]


@SETTINGS
@given(st.lists(line, min_size=1, max_size=60))
def test_account_fields_match_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no int, message string")
    got = {r["line_no"]: r for r in records.parse_account_activity(df).collect()}
    for i, text in enumerate(texts):
        row, parts = got[i], fields_of(text)
        if len(parts) < 7:
            assert row["error"] == "too_few_fields" and row["warning"] is None, repr(text)
            continue
        value = action_id_of(parts[4])
        assert row["error"] is None
        assert row["actionid"] == value, repr(text)
        assert row["warning"] == (None if value is not None else "bad_action_id"), repr(text)


def decode_rule(data: str):
    if not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return None
    body = data.rstrip("=")
    pad = len(data) - len(body)
    if pad == 0 and len(body) % 4 == 1:
        return None
    if pad and (len(data) % 4 != 0 or len(body) % 4 != 4 - pad):
        return None
    try:
        raw = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None
    return raw.decode("utf-8", errors="replace")


data_text = st.one_of(
    st.binary(max_size=12).map(lambda b: base64.b64encode(b).decode()),
    st.binary(max_size=12).map(lambda b: base64.b64encode(b).decode().rstrip("=")),
    st.text(st.sampled_from(list("QWJj+/=_- \n!")), max_size=10),
)


@SETTINGS
@given(st.lists(data_text, min_size=1, max_size=40))
def test_base64_matches_rule(spark, values):
    rows = [(str(i), '{"message":{"data":"%s"}}' % v.replace("\n", "\\n")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "event_id string, body string")
    got = {r["event_id"]: r for r in messages.decoded_envelopes(df).collect()}
    for i, v in enumerate(values):
        expected = decode_rule(v)
        row = got[str(i)]
        assert row["payload"] == expected, repr(v)
        assert row["envelope_error"] == (None if expected is not None else "bad_base64"), repr(v)


@SETTINGS
@given(st.lists(st.binary(max_size=10), min_size=1, max_size=30))
def test_invalid_utf8_is_replaced(spark, blobs):
    rows = [(str(i), '{"message":{"data":"%s"}}' % base64.b64encode(b).decode()) for i, b in enumerate(blobs)]
    df = spark.createDataFrame(rows, "event_id string, body string")
    got = {r["event_id"]: r["payload"] for r in messages.decoded_envelopes(df).collect()}
    for i, b in enumerate(blobs):
        text = got[str(i)]
        assert text is not None
        if all(ch != "�" for ch in b.decode("utf-8", errors="replace")):
            assert text == b.decode("utf-8")
        else:
            assert "�" in text


RFC3339 = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})")


def event_time_rule(value: str) -> int | None:
    """Epoch milliseconds of an event time attribute."""
    import datetime as dt
    if re.fullmatch(r"[0-9]{1,15}", value):
        return int(value)
    m = RFC3339.fullmatch(value)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    millis = int(((m.group(7) or ".")[1:] + "000")[:3])
    try:
        local = dt.datetime(year, month, day, hour, minute, second, millis * 1000)
    except ValueError:
        return None
    zone = m.group(8)
    ahead = 0
    if zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        ahead = (60 * oh + om) * (1 if zone[0] == "+" else -1)
    return (local - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1) - 60_000 * ahead


stamp = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1971, 2100), st.integers(1, 12), st.integers(1, 31), st.integers(0, 23),
    st.integers(0, 59), st.integers(0, 59),
    st.one_of(st.just(""), st.text(st.sampled_from("0123456789"), min_size=1, max_size=9).map(lambda f: "." + f)),
    st.one_of(st.just("Z"), st.builds(lambda sg, h, m: f"{sg}{h:02d}:{m:02d}",
                                      st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45]))),
)
attribute_value = st.one_of(
    stamp, st.integers(0, 10**15 - 1).map(str), st.integers(10**15, 10**17).map(str),
    st.text(st.sampled_from(list("0123456789-T:.Z ")), max_size=12),
)


@SETTINGS
@given(st.lists(attribute_value, min_size=1, max_size=40))
def test_event_time_matches_rule(spark, values):
    from ledgerstream.functions import attribute_event_time
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["t"] for r in df.select(
        "i", F.unix_millis(attribute_event_time(F.col("v"))).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == event_time_rule(v), repr(v)
