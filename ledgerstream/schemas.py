"""Schemas of the feeds, their stored tables and the intermediate frames.

Every schema is fixed in code; inputs are bound to it by position (the fields
of a line) or by name (tables), never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(38, 9)

# Topic rows as delivered.
TRANSFER_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("payload", T.StringType()),
])

ACCOUNT_ENVELOPES = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Stored tables.
RAW_LINES = T.StructType([T.StructField("message", T.StringType())])

TRANSFER_ACTIVITIES = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("ipaddr", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("srcacct", T.StringType()),
    T.StructField("destacct", T.StringType()),
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("customername", T.StringType()),
])

ACCOUNT_ACTIVITIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ipaddress", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("accountnumber", T.StringType()),
    T.StructField("actionid", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("actionby", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("input", T.StringType()),
])

# Columns a managed target carries besides its data, one partition per load
# and micro-batch, so that a replayed batch replaces its own rows.
LOAD_COLUMNS = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


@dataclass(frozen=True)
class Field:
    """One positional field of a feed line.

    ``kind`` is ``text`` (kept verbatim), ``amount`` (strict decimal, a bad
    value rejects the line) or ``int`` (strict 32-bit integer, a bad value
    becomes NULL and only warns).
    """

    name: str
    kind: str = "text"


@dataclass(frozen=True)
class Feed:
    """A feed: its name, the key column of its messages and its line layout."""

    name: str
    key: str
    fields: tuple[Field, ...]
    typed_schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


TRANSFER_FEED = Feed(
    name="transfer",
    key="message_id",
    fields=(
        Field("timestamp"), Field("ipaddr"), Field("action"), Field("srcacct"),
        Field("destacct"), Field("amount", "amount"), Field("customername"),
    ),
    typed_schema=TRANSFER_ACTIVITIES,
)

ACCOUNT_FEED = Feed(
    name="account",
    key="event_id",
    fields=(
        Field("id"), Field("ipaddress"), Field("action"), Field("accountnumber"),
        Field("actionid", "int"), Field("name"), Field("actionby"),
    ),
    typed_schema=ACCOUNT_ACTIVITIES,
)

# Reason codes of the rejects table.
TOO_FEW_FIELDS = "too_few_fields"
BAD_AMOUNT = "bad_amount"
BAD_ACTION_ID = "bad_action_id"
BAD_JSON = "bad_json"
MISSING_DATA = "missing_data"
BAD_BASE64 = "bad_base64"
SKIPPED_AFTER_ERROR = "skipped_after_error"
