"""Health checks of the feeds: reconciliation, redelivery, deduplication,
event-time coverage and archive profiling.

Per-message counts are computed on each payload's line array with
higher-order functions, so a message is never exploded and re-grouped; the
only shuffles are the groupings by message id, whose groups hold just the
redelivered copies of one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import (
    field0_instant,
    line_fields,
    slot_start,
    split_lines,
    strict_decimal,
    strict_int,
    utc_date,
    utc_hour,
)
from ledgerstream.operators.messages import account_lines, decoded_envelopes, with_event_time
from ledgerstream.operators.records import is_short_line, parse_account_activity
from ledgerstream.sources.topics import attributes_map


def _count(arr: Column, predicate) -> Column:
    return F.size(F.filter(arr, predicate)).cast("int")


def _short(line: Column) -> Column:
    return is_short_line(line)


def _bad_amount(line: Column) -> Column:
    return ~_short(line) & strict_decimal(F.get(line_fields(line), 5)).isNull()


def _bad_action_id(line: Column) -> Column:
    return ~_short(line) & strict_int(F.get(line_fields(line), 4)).isNull()


def transfer_message_counts(messages: DataFrame) -> DataFrame:
    """Per distinct ``message_id``: deliveries, and the lines of one
    delivery split into good, too short and bad amount."""
    lines = split_lines(F.col("payload"))
    per_row = messages.select(
        "message_id",
        F.size(lines).cast("int").alias("lines"),
        _count(lines, _short).alias("too_few_fields"),
        _count(lines, _bad_amount).alias("bad_amount"),
    )
    return (
        per_row.groupBy("message_id").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.first("lines").alias("lines"),
            F.first("too_few_fields").alias("too_few_fields"),
            F.first("bad_amount").alias("bad_amount"),
        )
        .select("message_id", "deliveries", "lines",
                (F.col("lines") - F.col("too_few_fields") - F.col("bad_amount"))
                .alias("good_lines"),
                "too_few_fields", "bad_amount")
    )


def account_event_counts(envelopes: DataFrame) -> DataFrame:
    """Per distinct ``event_id``: deliveries, the envelope error and the
    lines of one delivery split into typed, too short and bad action id."""
    decoded = decoded_envelopes(envelopes)
    lines = F.coalesce(split_lines(F.col("payload")), F.array().cast("array<string>"))
    per_row = decoded.select(
        "event_id",
        F.col("envelope_error"),
        F.size(lines).cast("int").alias("lines"),
        _count(lines, _short).alias("too_few_fields"),
        _count(lines, _bad_action_id).alias("bad_action_id"),
    )
    return (
        per_row.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.first("envelope_error").alias("envelope_error"),
            F.first("lines").alias("lines"),
            F.first("too_few_fields").alias("too_few_fields"),
            F.first("bad_action_id").alias("bad_action_id"),
        )
        .select("event_id", "deliveries", "envelope_error", "lines",
                (F.col("lines") - F.col("too_few_fields")).alias("typed_lines"),
                "too_few_fields", "bad_action_id")
    )


def rejects_by_origin(messages: DataFrame) -> DataFrame:
    """Per sending system (the ``origin`` attribute, NULL when absent) and
    UTC publish day: lines delivered, lines rejected by reason and the
    reject rate.  Every delivery counts.  Lines are counted on each
    payload's line array, so nothing is exploded before the partial
    aggregation."""
    lines = split_lines(F.col("payload"))
    per_row = messages.select(
        F.try_element_at(attributes_map(F.col("attributes")), F.lit("origin")).alias("origin"),
        utc_date(F.col("publish_time")).alias("day"),
        F.size(lines).alias("_lines"),
        F.size(F.filter(lines, _short)).alias("_short"),
        F.size(F.filter(lines, _bad_amount)).alias("_bad"),
    )
    return (
        per_row.groupBy("origin", "day").agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum("_short").cast("bigint").alias("too_few_fields"),
            F.sum("_bad").cast("bigint").alias("bad_amount"))
        .withColumn("reject_rate", F.when(
            F.col("lines") > 0, (F.col("too_few_fields") + F.col("bad_amount")) / F.col("lines"))
            .otherwise(F.lit(0.0)))
    )


def account_rejects_by_origin(envelopes: DataFrame) -> DataFrame:
    """Per sending system (``message.attributes.origin`` of the envelope,
    NULL when absent or unreadable) and UTC event day: envelopes delivered,
    envelope failures by reason, decoded lines, short lines and lines with an
    unreadable action id.  Every delivery counts; the JSON of each body is
    parsed once and lines are counted on their array, not exploded."""
    decoded = decoded_envelopes(envelopes, {"origin": "$.message.attributes.origin"})
    lines = F.coalesce(split_lines(F.col("payload")), F.array().cast("array<string>"))
    error = F.col("envelope_error")
    per_row = decoded.select(
        "origin", utc_date(F.col("event_time")).alias("day"),
        (error == "bad_json").cast("int").alias("_bad_json"),
        (error == "missing_data").cast("int").alias("_missing"),
        (error == "bad_base64").cast("int").alias("_bad_b64"),
        F.size(lines).alias("_lines"),
        F.size(F.filter(lines, _short)).alias("_short"),
        F.size(F.filter(lines, _bad_action_id)).alias("_bad_id"),
    )
    return per_row.groupBy("origin", "day").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum(F.coalesce("_bad_json", F.lit(0))).cast("bigint").alias("bad_json"),
        F.sum(F.coalesce("_missing", F.lit(0))).cast("bigint").alias("missing_data"),
        F.sum(F.coalesce("_bad_b64", F.lit(0))).cast("bigint").alias("bad_base64"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_short").cast("bigint").alias("too_few_fields"),
        F.sum("_bad_id").cast("bigint").alias("bad_action_id"),
    )


def behind_earlier(rows: DataFrame, key: str, order: list[str], time: str, latest: str,
                   slot_seconds: int = 60) -> DataFrame:
    """Rows whose ``time`` lies before that of a row delivered earlier under the same
    ``key``, with the ``latest`` such time and ``behind_seconds``.

    Delivery follows ``order``, whose first column is a timestamp.  The running maximum
    is taken within each key and short slot of delivery time; the maximum of all
    earlier slots is carried in from one summary row per slot, so a hot key is
    never ordered in one task.
    """
    rows = rows.withColumn("_slot", slot_start(F.unix_micros(order[0]), int(slot_seconds) * 1_000_000))
    within = Window.partitionBy(key, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_slot").agg(F.max(time).alias("_slot_max")).select(
        key, "_slot", F.max("_slot_max").over(earlier).alias("_carried"))
    return (
        rows.withColumn("_within", F.max(time).over(within))
        .join(carried, [key, "_slot"])
        .withColumn(latest, F.greatest("_within", "_carried"))
        .where(F.col(time) < F.col(latest))
        .withColumn("behind_seconds", (F.unix_micros(latest) - F.unix_micros(time)) / F.lit(1e6))
        .drop("_slot", "_within", "_carried")
    )


def ordering_gaps(messages: DataFrame) -> DataFrame:
    """Distinct messages whose event time is earlier than that of a message published
    before them (publish time, then message id) under the same ordering key."""
    rows = (
        with_event_time(messages)
        .where(F.col("ordering_key").isNotNull() & F.col("event_time").isNotNull())
        .select("ordering_key", "message_id", "publish_time", "event_time")
        .dropDuplicates(["message_id"])
    )
    return behind_earlier(rows, "ordering_key", ["publish_time", "message_id"], "event_time",
                          "prior_max_event_time").select(
        "ordering_key", "message_id", "publish_time", "event_time", "prior_max_event_time", "behind_seconds")


def account_ordering_gaps(envelopes: DataFrame) -> DataFrame:
    """Account lines of distinct events that are older, by the time in their id, than a
    line delivered before them (event time, event id, line) on the same account."""
    parsed = parse_account_activity(account_lines(envelopes, keep=("event_time",)))
    rows = (
        parsed.where(F.col("error").isNull())
        .select("event_id", "line_no", "accountnumber", F.col("event_time").alias("publish_time"),
                field0_instant(F.col("id")).alias("line_time"))
        .where(F.col("line_time").isNotNull())
        .dropDuplicates(["event_id", "line_no"])
    )
    return behind_earlier(rows, "accountnumber", ["publish_time", "event_id", "line_no"], "line_time",
                          "latest_before").select(
        "event_id", "line_no", "accountnumber", "publish_time", "line_time", "latest_before", "behind_seconds")


def lag_by_origin(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sending system (the ``origin`` attribute) and UTC publish hour,
    over distinct messages: how many there are, how many carry an event
    time, the approximate 50th, 90th and 99th percentile and the exact
    maximum of publish time minus event time in seconds.  Only small
    per-message rows are deduplicated before the partial aggregation."""
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1e6)
    per_message = (
        with_event_time(messages)
        .select("message_id",
                F.try_element_at(attributes_map(F.col("attributes")), F.lit("origin")).alias("origin"),
                utc_hour(F.col("publish_time")).alias("hour"),
                lag.cast("double").alias("lag"))
        .dropDuplicates(["message_id"])
    )
    return per_message.groupBy("origin", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag").alias("timed"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("lag").alias("max_lag_seconds"),
    ).select("origin", "hour", "messages", "timed",
             F.col("_q")[0].alias("lag_p50_seconds"), F.col("_q")[1].alias("lag_p90_seconds"),
             F.col("_q")[2].alias("lag_p99_seconds"), "max_lag_seconds")


def redeliveries(rows: DataFrame, key: str, feed: str) -> DataFrame:
    """Ids delivered in two or more rows, with the number of rows."""
    return (
        rows.groupBy(F.col(key).alias("message_id"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
        .select(F.lit(feed).alias("feed"), "message_id", "deliveries")
    )


def dedupe(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``.  Rows sharing a key are identical redeliveries,
    so any copy will do.  On a stream this keeps every key seen in the state
    store, so copies are dropped however far apart they arrive."""
    return rows.dropDuplicates([key])


def late_messages(messages: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Distinct messages whose event time is more than ``lateness_seconds``
    before their publish time, with the lag in seconds.  Filtering comes
    before deduplication, so only late rows are shuffled."""
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1e6)
    late = (
        with_event_time(messages)
        .where(F.col("event_time").isNotNull())
        .withColumn("lag_seconds", lag.cast("double"))
        .where(F.col("lag_seconds") > F.lit(float(lateness_seconds)))
        .select("message_id", "publish_time", "event_time", "lag_seconds")
    )
    return late.dropDuplicates(["message_id"])


def event_time_coverage(messages: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Per UTC publish day over distinct messages: how many carry an event
    time, how many do not and how many are late."""
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1e6)
    per_message = (
        with_event_time(messages)
        .select("message_id", utc_date(F.col("publish_time")).alias("day"),
                F.col("event_time").isNotNull().alias("has_time"),
                F.coalesce(lag > F.lit(float(lateness_seconds)), F.lit(False)).alias("late"))
        .dropDuplicates(["message_id"])
    )
    return per_message.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("has_time").alias("with_event_time"),
        F.count_if(~F.col("has_time")).alias("without_event_time"),
        F.count_if("late").alias("late"),
    )


def archive_outcomes(parsed: DataFrame, archive: str) -> DataFrame:
    """Per outcome of a parsed raw archive (``ok`` or the error or warning
    reason), the number of rows."""
    outcome = F.coalesce(F.col("error"), F.col("warning"), F.lit("ok")) \
        if "warning" in parsed.columns else F.coalesce(F.col("error"), F.lit("ok"))
    return parsed.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines")
    ).select(F.lit(archive).alias("archive"), "outcome", "lines")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Line texts (exact) archived in two or more rows; NULLs ignored."""
    return (
        raw.where(F.col("message").isNotNull())
        .groupBy("message").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
