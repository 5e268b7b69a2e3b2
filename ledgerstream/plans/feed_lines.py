"""Line-level views of both feeds: reading, unwrapping, decoding, exploding,
structuring and rejecting, one row per delivered message or line.

These are the ingestion jobs' building blocks run as batch queries over the
stored topics; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import errors, loads, messages, records
from ledgerstream.plans.sql_rules import (
    MESSAGE_EVENT_TIME,
    TRANSFER_LINES,
    parsed_accounts,
    parsed_transfers,
)
from ledgerstream.schemas import ACCOUNT_ENVELOPES, ACCOUNT_FEED, RAW_LINES, TRANSFER_MESSAGES
from ledgerstream.sources import TableSet, topics


def _transfer_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "transfer_messages", TRANSFER_MESSAGES)


def _account_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableSet(data_dir).read(spark, "account_envelopes", ACCOUNT_ENVELOPES)


def read_transfer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer topic as a typed message frame with attributes as a map."""
    return topics.read_transfer_messages(_transfer_topic(spark, data_dir))


def read_account_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account topic, one unparsed envelope text per delivered event."""
    return topics.read_account_envelopes(_account_topic(spark, data_dir))


def message_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transfer message with its event time from the ``timestamp``
    attribute (epoch milliseconds or RFC 3339), NULL when unreadable."""
    return messages.with_event_time(_transfer_topic(spark, data_dir)).select(
        "message_id", "publish_time", "event_time")


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message id, publish time and base64 data of every envelope, with
    ``bad_json`` or ``missing_data`` for bodies that fail."""
    return messages.unwrap_envelopes(_account_topic(spark, data_dir))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 payload of every envelope that yields data, ``bad_base64``
    where the data is not strict base64."""
    return messages.decode_payloads(_account_topic(spark, data_dir))


def explode_transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer payload split into numbered lines."""
    return messages.transfer_lines(_transfer_topic(spark, data_dir))


def explode_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded account payload split into numbered lines."""
    return messages.account_lines(_account_topic(spark, data_dir))


def parse_transfer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer line with its seven typed fields and an error code."""
    return records.parse_transfers(explode_transfer_lines(spark, data_dir))


def parse_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded account line with its seven typed fields, an error for
    short lines and a warning for unreadable action ids."""
    return records.parse_account_activity(explode_account_lines(spark, data_dir))


def typed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed transfer rows that the delivered messages contain."""
    return records.transfer_rows(parse_transfer_lines(spark, data_dir))


def transfer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer line that ingestion sets aside, with its reason."""
    return errors.line_rejects(parse_transfer_lines(spark, data_dir), "transfer", "message_id")


def account_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed account envelopes, short lines and warned lines, from one
    pass over the envelopes."""
    classified = loads.classify_accounts(_account_topic(spark, data_dir))
    return loads.load_rejects(classified, ACCOUNT_FEED, "event_id")


def stop_message_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stop-at-first-error policy does with each decoded account
    line: ``typed``, ``raw_only`` (the first short line) or ``skipped``."""
    decoded = messages.decoded_envelopes(_account_topic(spark, data_dir))
    return errors.stop_message_lines(decoded, "event_id").select(
        "event_id", "line_no", "message", "outcome")


def rebuild_transfers_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transfer rows rebuilt from the raw line archive; bad lines give
    no row (see :func:`raw_archive_rejects` for them)."""
    raw = TableSet(data_dir).read(spark, "transfer_raw", RAW_LINES)
    return records.transfer_rows(records.parse_transfers(raw))


def rebuild_account_activity_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account rows rebuilt from the raw account line archive."""
    raw = TableSet(data_dir).read(spark, "account_raw", RAW_LINES)
    return records.account_rows(records.parse_account_activity(raw))


def raw_archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects of both raw archives when rebuilt: the lines that give no
    typed row, and account lines whose action id does not read.  Archive
    rows carry no message id or position, so those columns are NULL."""
    tables = TableSet(data_dir)
    transfer = records.parse_transfers(tables.read(spark, "transfer_raw", RAW_LINES))
    account = records.parse_account_activity(tables.read(spark, "account_raw", RAW_LINES))
    no_key = F.lit(None).cast("string")
    return (
        errors.line_rejects(transfer.withColumn("message_id", no_key)
                            .withColumn("line_no", F.lit(None).cast("int")),
                            "transfer", "message_id")
        .unionByName(errors.line_rejects(account.withColumn("message_id", no_key)
                                         .withColumn("line_no", F.lit(None).cast("int")),
                                         "account", "message_id"))
    )


# --- the same results stated in DuckDB SQL over the stored tables ---------

TRANSFER_COLUMNS_SQL = 'p."timestamp", p.ipaddr, p.action, p.srcacct, p.destacct, p.amount, p.customername'
ACCOUNT_COLUMNS_SQL = "p.id, p.ipaddress, p.action, p.accountnumber, p.actionid, p.name, p.actionby"

EXPLODE_TRANSFER_LINES_SQL = f"""WITH {TRANSFER_LINES}
SELECT message_id, line_no, message FROM transfer_lines"""

PARSE_TRANSFER_LINES_SQL = f"""WITH {TRANSFER_LINES}, {parsed_transfers("transfer_lines", "p")}
SELECT p.message_id, p.line_no, p.message, {TRANSFER_COLUMNS_SQL}, p.error FROM p"""

TYPED_TRANSFERS_SQL = f"""WITH {TRANSFER_LINES}, {parsed_transfers("transfer_lines", "p")}
SELECT {TRANSFER_COLUMNS_SQL} FROM p WHERE p.error IS NULL"""

TRANSFER_REJECTS_SQL = f"""WITH {TRANSFER_LINES}, {parsed_transfers("transfer_lines", "p")}
SELECT 'transfer' AS feed, 'line' AS stage, p.error AS reason, 'error' AS severity,
       p.message_id, p.line_no, p.message AS input
FROM p WHERE p.error IS NOT NULL"""

REBUILD_TRANSFERS_FROM_RAW_SQL = f"""WITH {parsed_transfers("transfer_raw", "p")}
SELECT {TRANSFER_COLUMNS_SQL} FROM p WHERE p.error IS NULL"""

REBUILD_ACCOUNT_ACTIVITY_FROM_RAW_SQL = f"""WITH {parsed_accounts("account_raw", "p")}
SELECT {ACCOUNT_COLUMNS_SQL} FROM p WHERE p.error IS NULL"""

MESSAGE_EVENT_TIME_SQL = f"""WITH {MESSAGE_EVENT_TIME}
SELECT message_id, publish_time, event_time FROM message_times"""
