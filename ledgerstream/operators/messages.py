"""From delivered messages to numbered lines.

Transfer messages carry their lines as plain text; account envelopes carry
them as base64 inside a JSON body.  Both end as a ``Lines`` frame: the
message key, ``line_no`` counted from 0 within the payload, and the line
text in ``message``.  All steps are narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstream.functions import (
    attribute_event_time,
    bad_base64_error,
    base64_utf8,
    envelope_error,
    json_document,
    message_field,
    split_lines,
    strict_base64,
)
from ledgerstream.operators.rows import keep_rows
from ledgerstream.sources.topics import attributes_map


def with_event_time(messages: DataFrame, attribute: str = "timestamp",
                    attributes_col: str = "attributes") -> DataFrame:
    """Add ``event_time`` from a message attribute (exact, case-sensitive
    key).  Accepts the attributes as a map or as the delivered list of
    key/value structs.  A missing or unreadable value gives NULL; the message
    is kept either way."""
    attrs = F.col(attributes_col)
    if isinstance(messages.schema[attributes_col].dataType, T.ArrayType):
        attrs = attributes_map(attrs)
    value = F.try_element_at(attrs, F.lit(attribute))
    return messages.withColumn("event_time", attribute_event_time(value))


def _parsed(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``_doc`` (the body parsed once) and ``_error``.

    Of a key that an object repeats, the last value counts.  Spark refuses such
    objects unless the session allows them, so this turns the setting on.
    """
    envelopes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (envelopes
            .withColumn("_doc", json_document(F.col("body")))
            .withColumn("_error", envelope_error(F.col("body"), F.col("_doc"))))


def unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse each envelope body: ``event_id, message_id, publish_time, data,
    error`` (``bad_json`` or ``missing_data``; the values are NULL then).
    One row per input row."""
    ok = F.col("_error").isNull()
    return _parsed(envelopes).select(
        "event_id",
        F.when(ok, message_field(F.col("_doc"), "messageId")).alias("message_id"),
        F.when(ok, message_field(F.col("_doc"), "publishTime")).alias("publish_time"),
        F.when(ok, message_field(F.col("_doc"), "data")).alias("data"),
        F.col("_error").alias("error"),
    )


def decoded_envelopes(envelopes: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Unwrap and decode, each step once per row.

    Keeps every input column and adds ``payload`` (UTF-8 text) and
    ``envelope_error`` (``bad_json``, ``missing_data``, ``bad_base64`` or
    NULL).  ``payload`` is NULL exactly when the envelope failed.  ``fields``
    maps further column names to JSON paths read, as text, from the same
    parse of the body (NULL when absent or not readable).
    """
    parsed = _parsed(envelopes)
    for name, path in (fields or {}).items():
        parsed = parsed.withColumn(name, F.try_variant_get(F.col("_doc"), path, "string"))
    return (
        parsed
        .withColumn("_data", F.when(F.col("_error").isNull(), message_field(F.col("_doc"), "data")))
        .withColumn("_strict", strict_base64(F.col("_data")))
        .withColumn("payload", F.when(F.col("_strict"), base64_utf8(F.col("_data"))))
        .withColumn("envelope_error", F.coalesce(
            F.col("_error"), bad_base64_error(F.col("_data"), F.col("_strict"))))
        .drop("_doc", "_error", "_data", "_strict")
    )


def decode_payloads(envelopes: DataFrame) -> DataFrame:
    """``event_id, payload, error`` for every envelope whose body yields
    data; ``error`` is ``bad_base64`` (payload NULL) or NULL."""
    decoded = decoded_envelopes(envelopes).select(
        "event_id", "payload", F.col("envelope_error").alias("error"))
    return keep_rows(decoded, F.col("error").isNull() | (F.col("error") == "bad_base64"))


def explode_lines(messages: DataFrame, key: str, payload: str = "payload",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of every payload: ``key, line_no, message`` plus the
    ``keep`` columns.  Redelivered copies repeat their lines; a NULL payload
    gives no lines."""
    return messages.select(
        key, *keep,
        F.posexplode(split_lines(F.col(payload))).alias("line_no", "message"),
    )


def transfer_lines(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of transfer messages: ``message_id, line_no, message``."""
    return explode_lines(messages, "message_id", keep=keep)


def account_lines(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of decodable account envelopes: ``event_id, line_no, message``,
    the text as decoded (U+FFFD replacements included)."""
    return explode_lines(decoded_envelopes(envelopes), "event_id", keep=keep)
