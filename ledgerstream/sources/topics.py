"""The two topics: transfer messages and account envelopes.

Both readers give the same frame for a batch and a stream read, so every
operator downstream serves backfills and Structured Streaming alike.  A
broker connector (Kafka, a cloud topic) plugs in through ``fmt`` and
``options``; its rows must carry the columns of the fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.schemas import ACCOUNT_ENVELOPES, TRANSFER_MESSAGES


def _open(spark: SparkSession, schema, path: str | None, *, stream: bool,
          fmt: str, options: dict | None) -> DataFrame:
    reader = (spark.readStream if stream else spark.read).schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path is not None else reader.load()


def transfer_messages(spark: SparkSession, path: str | None = None, *,
                      stream: bool = False, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Transfer topic rows as delivered, with the fixed topic schema
    (``message_id, publish_time, ordering_key, attributes, payload``)."""
    return _open(spark, TRANSFER_MESSAGES, path, stream=stream, fmt=fmt,
                 options=options)


def account_envelopes(spark: SparkSession, path: str | None = None, *,
                      stream: bool = False, fmt: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Account topic push deliveries as delivered
    (``event_id, event_time, source, body``)."""
    return _open(spark, ACCOUNT_ENVELOPES, path, stream=stream, fmt=fmt,
                 options=options)


def attributes_map(attributes: Column) -> Column:
    """Message attributes (``array<struct<key, value>>``) as a map.

    Keys are case-sensitive; entries with a NULL key are dropped, and when a
    key repeats the last value wins, whatever the session's map-key policy.
    """
    unique = F.filter(
        attributes,
        lambda e, i: e["key"].isNotNull() & ~F.exists(
            F.slice(attributes, i + 2, F.greatest(F.size(attributes) - i - 1, F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )
    return F.map_from_entries(unique)


def _header_map(headers: Column) -> Column:
    """Broker record headers (``array<struct<key, value: binary>>``) as
    attributes, values read as UTF-8."""
    return F.transform(headers, lambda h: F.struct(
        h["key"].alias("key"), F.make_valid_utf8(h["value"].cast("string")).alias("value")))


def messages_from_broker(records: DataFrame) -> DataFrame:
    """Transfer topic rows from a broker source's records (``key, value,
    topic, partition, offset, timestamp, headers``, as Spark's Kafka source
    gives them): the value is the payload, the record key the ordering key,
    the headers the attributes, and ``topic-partition-offset`` the message
    id, which a redelivered record repeats."""
    headers = (_header_map(F.col("headers")) if "headers" in records.columns
               else F.array().cast("array<struct<key:string,value:string>>"))
    return records.select(
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.coalesce(headers, F.array().cast("array<struct<key:string,value:string>>"))
        .alias("attributes"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def envelopes_from_broker(records: DataFrame) -> DataFrame:
    """Account topic rows from a broker source's records: the value is the
    envelope body (NULL when the record has no value), the record timestamp
    the event time and ``topic-partition-offset`` the event id."""
    return records.select(
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("event_id"),
        F.col("timestamp").alias("event_time"),
        F.col("topic").alias("source"),
        F.col("value").cast("string").alias("body"),
    )


def read_transfer_messages(messages: DataFrame) -> DataFrame:
    """Typed message frame: ``message_id, publish_time, attributes`` as
    ``map<string,string>`` and the untouched ``payload``.  One row per input
    row; redelivered copies are kept."""
    return messages.select(
        "message_id",
        "publish_time",
        attributes_map(F.col("attributes")).alias("attributes"),
        "payload",
    )


def read_account_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelope frame: ``event_id, event_time, body``, the body unparsed and
    exactly as delivered (NULL when the event had no data)."""
    return envelopes.select("event_id", "event_time", "body")
