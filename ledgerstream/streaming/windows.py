"""Event-time window counts over the ingested lines, batch and stream.

Redelivered copies count once.  In batch, lines are summed per message and
window before the shuffle; since copies are identical, a message's sums over
all its copies are exact multiples of its per-copy sums, and dividing by the
number of copies (the number of first lines) gives the per-copy values.  So
one small row per message is shuffled, never its lines or payload.  Windows
are aligned to the epoch, that is to whole UTC minutes and hours.  No
watermark is set, so a line counts in its own window however late it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import line_fields, split_lines, strict_decimal
from ledgerstream.operators import messages, records


def transfer_lines_with_event_time(messages_df: DataFrame) -> DataFrame:
    """Good transfer lines of messages with an event time:
    ``message_id, line_no, event_time, amount``."""
    timed = messages.with_event_time(messages_df).where(F.col("event_time").isNotNull())
    lines = messages.transfer_lines(timed, keep=("event_time",))
    parsed = records.parse_transfers(lines)
    return parsed.where(F.col("error").isNull()).select(
        "message_id", "line_no", "event_time", "amount")


def transfers_per_window(messages_df: DataFrame, duration: str = "60 seconds") -> DataFrame:
    """Per event-time window: good lines of distinct messages and their
    exact total amount.  Batch only; see :func:`transfers_per_window_stream`."""
    timed = messages.with_event_time(messages_df).where(F.col("event_time").isNotNull())
    parsed = records.parse_transfers(messages.transfer_lines(timed, keep=("event_time",)))
    good = F.col("error").isNull()
    per_message = parsed.groupBy("message_id", F.window("event_time", duration).alias("w")).agg(
        F.count_if(F.col("line_no") == 0).alias("_copies"),
        F.count_if(good).alias("_good"),
        F.sum(F.when(good, F.col("amount"))).alias("_sum"),
    )
    per_copy = per_message.where(F.col("_good") > 0).select(
        "w",
        (F.col("_good") / F.col("_copies")).cast("bigint").alias("_good"),
        (F.col("_sum") / F.col("_copies")).cast("decimal(38,9)").alias("_sum"),
    )
    return (
        per_copy.groupBy("w")
        .agg(F.sum("_good").alias("transfers"), F.sum("_sum").alias("total_amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "transfers", "total_amount")
    )


def _good_amount(line: Column) -> Column:
    fields = line_fields(line)
    return F.when(~records.is_short(fields), strict_decimal(F.get(fields, 5)))


def transfers_per_window_stream(messages_stream: DataFrame,
                                duration: str = "60 seconds") -> DataFrame:
    """Streaming form of :func:`transfers_per_window`.

    Each message is reduced to its id, time and amounts before repeated ids are
    dropped in the state store, so payloads are never shuffled.  The window
    aggregate keeps every window in state; run it in ``update`` or
    ``complete`` output mode.  Its final result equals the batch result.
    """
    amounts = F.array_compact(F.transform(split_lines(F.col("payload")), _good_amount))
    unique = messages.with_event_time(messages_stream).where("event_time IS NOT NULL") \
        .select("message_id", "event_time", amounts.alias("amounts")).dropDuplicates(["message_id"])
    return (
        unique.select("event_time", F.explode("amounts").alias("amount"))
        .groupBy(F.window("event_time", duration).alias("w"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("total_amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "transfers", "total_amount")
    )


def account_lines_with_event_time(envelopes_df: DataFrame) -> DataFrame:
    """Typed account lines (seven or more fields) of decodable envelopes with
    their envelope's ``event_time``."""
    lines = messages.account_lines(envelopes_df, keep=("event_time",))
    parsed = records.parse_account_activity(lines)
    return parsed.where(F.col("error").isNull()).select(
        "event_id", "line_no", "event_time", "accountnumber")


def actions_per_window(envelopes_df: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per event-time window: typed account lines of distinct events and the
    distinct accounts they touch."""
    lines = account_lines_with_event_time(envelopes_df).dropDuplicates(["event_id", "line_no"])
    return (
        lines.groupBy(F.window("event_time", duration).alias("w"))
        .agg(F.count(F.lit(1)).alias("actions"),
             F.count_distinct("accountnumber").alias("accounts"))
        .select(F.col("w.start").alias("window_start"), "actions", "accounts")
    )


def actions_per_window_stream(envelopes_stream: DataFrame,
                              duration: str = "1 hour") -> DataFrame:
    """Streaming form of :func:`actions_per_window` before the distinct
    count: per window and account, the number of actions.  Envelopes are reduced to
    their account numbers before repeated ones are dropped.  Summing
    ``actions`` and counting rows per window of its final state gives the
    batch result exactly (streaming aggregates cannot count distinct)."""
    whole = F.filter(split_lines(F.col("payload")), lambda line: ~records.is_short_line(line))
    accounts = F.transform(whole, lambda line: F.get(line_fields(line), F.lit(3)))
    unique = messages.decoded_envelopes(envelopes_stream).select("event_id", "event_time", accounts.alias("accounts")) \
        .dropDuplicates(["event_id"])
    return (
        unique.select("event_time", F.explode("accounts").alias("accountnumber"))
        .groupBy(F.window("event_time", duration).alias("w"), "accountnumber")
        .agg(F.count(F.lit(1)).alias("actions"))
        .select(F.col("w.start").alias("window_start"), "accountnumber", "actions")
    )
