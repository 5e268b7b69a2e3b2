"""Sessions of account actions separated by more than a gap of inactivity.

A per-account window over all actions would put a hot account's every row
in one task.  Instead actions are first summarised per account and
gap-sized time slot (first time, last time, count): within one slot no two
consecutive actions can be more than a gap apart, so a session boundary can
only fall between two non-empty slots, exactly where the next slot's first
time exceeds the previous slot's last time by more than the gap.  The
ordered pass then runs over slot summaries, at most one row per account
and slot, and sessions are the runs of slots between boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant, slot_start


def sessionize(actions: DataFrame, gap_seconds: int = 1800, key: str = "accountnumber",
               time_col: str = "t") -> DataFrame:
    """``key, session_start, session_end, actions`` from rows with a
    timestamp column ``time_col``; rows without a time are left out."""
    gap_us = int(gap_seconds) * 1_000_000
    micros = F.unix_micros(F.col(time_col))
    slots = (
        actions.where(F.col(time_col).isNotNull())
        .withColumn("_us", micros)
        .groupBy(key, slot_start(F.col("_us"), gap_us).alias("_slot"))
        .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
             F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy(key).orderBy("_slot")
    starts = slots.withColumn(
        "_new", F.coalesce(
            (F.col("_first") - F.lag("_last").over(order)) > F.lit(gap_us), F.lit(True)
        ).cast("int"),
    ).withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.groupBy(key, "_session")
        .agg(F.min("_first").alias("_start"), F.max("_last").alias("_end"),
             F.sum("_n").alias("actions"))
        .select(key, F.timestamp_micros("_start").alias("session_start"),
                F.timestamp_micros("_end").alias("session_end"), "actions")
    )


def account_sessions(actions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of the typed account table, action times read from the
    20-digit ids."""
    timed = actions.select("accountnumber", field0_instant(F.col("id")).alias("t"))
    return sessionize(timed, gap_seconds)


def account_sessions_stream(actions_stream: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Streaming form of :func:`account_sessions` with Spark's session
    windows; run it in ``complete`` or ``update`` output mode.

    A session window closes when the next event is at least ``gap`` after
    the last one, whereas a session here continues through a gap of exactly
    ``gap``; the window gap is therefore one microsecond longer.  The session
    end is the last action time, not the window end.
    """
    timed = actions_stream.select("accountnumber", field0_instant(F.col("id")).alias("t")) \
        .where(F.col("t").isNotNull())
    window_gap = f"{int(gap_seconds) * 1_000_000 + 1} microseconds"
    return (
        timed.groupBy("accountnumber", F.session_window("t", window_gap).alias("w"))
        .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
             F.count(F.lit(1)).alias("actions"))
        .select("accountnumber", "session_start", "session_end", "actions")
    )
