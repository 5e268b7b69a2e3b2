"""Sending systems that fall silent.

A stream keeps the first and last message time of each sender and time slot.  A slot is as
long as the allowed silence, so silences lie between slots and are found from these few rows.
After every micro-batch the alerts are derived again from all slots: a silence shows as soon as
any sender's messages are late enough, a late message takes a wrong alert back, and a
restarted stream repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.functions import slot_start
from ledgerstream.operators.upserts import replace_by_key
from ledgerstream.sources.topics import attributes_map

SLOT_KEYS = ["origin", "slot"]


def sender_slots(messages: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """``origin, slot, first, last``: message times per sender and slot, in
    epoch microseconds.  Messages without a sender count for the clock only."""
    at = F.unix_micros("publish_time")
    return messages.select(attributes_map(F.col("attributes"))["origin"].alias("origin"), at.alias("at")) \
        .groupBy("origin", slot_start(F.col("at"), allowed_seconds * 1_000_000).alias("slot")) \
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))


def silences(slots: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """``origin, last_seen, alert_time, resumed_at`` of every silence longer than allowed,
    up to the latest message of any sender."""
    allowed = allowed_seconds * 1_000_000
    now = slots.agg(F.max("last").alias("now"))
    following = F.lead("first").over(Window.partitionBy("origin").orderBy("slot"))
    return slots.where("origin IS NOT NULL").withColumn("next", following).crossJoin(F.broadcast(now)) \
        .where(F.coalesce("next", "now") - F.col("last") > allowed) \
        .select("origin", F.timestamp_micros("last").alias("last_seen"),
                F.timestamp_micros(F.col("last") + allowed).alias("alert_time"),
                F.timestamp_micros("next").alias("resumed_at"))


def start_silence_alerts(messages_stream: DataFrame, slots_table: str, alerts_folder: str, folder: str,
                         checkpoint: str, allowed_seconds: int = 3600, available_now: bool = False) -> StreamingQuery:
    """Watch a message stream.  ``slots_table`` keeps the slots (stored in versions under
    ``folder``); after each micro-batch, ``alerts_folder/batch=<n>`` holds all alerts as of then."""
    def update(changed: DataFrame, batch_id: int) -> None:
        replace_by_key(changed, slots_table, SLOT_KEYS, folder)
        changed.sparkSession.catalog.refreshTable(slots_table)
        silences(changed.sparkSession.table(slots_table), allowed_seconds) \
            .write.mode("overwrite").parquet(f"{alerts_folder}/batch={batch_id}")

    writer = sender_slots(messages_stream, allowed_seconds).writeStream.outputMode("update") \
        .foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
