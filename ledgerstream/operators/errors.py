"""Rejects and error policies.

Bad input never disappears silently: every line or envelope that is set
aside becomes one row of a ``Rejects`` frame
(``feed, stage, reason, severity, message_id, line_no, input``).

Three policies decide what a bad line does to the rest of the load:

- ``quarantine`` (default): every line is archived, good lines are typed and
  bad ones become rejects;
- ``stop_message``: the first bad line of a payload (too short; for
  transfers also a bad amount) is archived and ends its message; later lines
  are reported as ``skipped_after_error``;
- ``fail``: any bad line fails the batch before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import split_lines
from ledgerstream.operators.records import is_short_line
from ledgerstream.operators.rows import keep_rows

POLICIES = ("quarantine", "stop_message", "fail")

def line_rejects(parsed: DataFrame, feed: str, key: str) -> DataFrame:
    """One reject per line with ``error`` (severity ``error``) and, where a
    ``warning`` column exists, one per warned line (severity ``warning``)."""
    has_warning = "warning" in parsed.columns
    reason = F.coalesce(F.col("error"), F.col("warning")) if has_warning else F.col("error")
    severity = F.when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.lit("warning"))
    return keep_rows(parsed.select(
        F.lit(feed).alias("feed"),
        F.lit("line").alias("stage"),
        reason.alias("reason"),
        severity.alias("severity"),
        F.col(key).alias("message_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("message").alias("input"),
    ), F.col("reason").isNotNull())


def first_short_line(lines: Column, width: int = 7) -> Column:
    """1-based position of the first line of under ``width`` fields in a
    payload's line array, 0 when there is none."""
    flags = F.transform(lines, lambda line: is_short_line(line, width))
    return F.array_position(flags, True).cast("int")


def line_outcome(line_no: Column, first_short: Column) -> Column:
    """Fate of a line under ``stop_message``: ``typed`` before the first
    short line (or when there is none), ``raw_only`` for that line and
    ``skipped`` after it.  ``line_no`` counts from 0."""
    pos = line_no + 1
    return (
        F.when((first_short == 0) | (pos < first_short), F.lit("typed"))
        .when(pos == first_short, F.lit("raw_only"))
        .otherwise(F.lit("skipped"))
    )


def stop_message_lines(messages: DataFrame, key: str, payload: str = "payload",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode payloads into lines with their ``outcome`` under
    ``stop_message``.  The cut is decided on each payload's own line array,
    so it needs no shuffle and no ordering across rows."""
    arr = split_lines(F.col(payload))
    # The cut is computed in its own projection before exploding: next to
    # the generator it would be evaluated once per produced line.  The outer
    # explode keeps Spark from inferring a non-empty filter on the array and
    # pushing it, with the whole decoding chain, below the projections.
    return (
        messages
        .select(key, *keep, arr.alias("_lines"))
        .select(key, *keep, "_lines", first_short_line(F.col("_lines")).alias("_first_short"))
        .select(key, *keep, "_first_short",
                F.posexplode_outer("_lines").alias("line_no", "message"))
        .where(F.col("line_no").isNotNull())
        .withColumn("outcome", line_outcome(F.col("line_no"), F.col("_first_short")))
        .drop("_first_short")
    )
