"""Transfers joined to the latest account action before them.

This is an as-of join, computed without emitting pairs of transfers and actions:
the latest action so far is a running maximum over the transfers and actions of an
account in time order, taken in short time slots (see ``running``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import ascii_upper_trim, field0_instant
from ledgerstream.operators.running import up_to_now

CREDENTIAL_CHANGES = ("PASSWORD_RESET", "ADDRESS_CHANGE")
#: Actions that block or unblock an account; of several at the same time the last named wins.
BLOCKING = ("UNFREEZE", "FREEZE", "CLOSE")


def with_latest_action(transfers: DataFrame, actions: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``timestamp, srcacct, destacct, amount`` and ``_us`` of every transfer row, with
    the ``latest`` action of one of ``kinds`` on ``srcacct`` at or before it: a
    struct of ``us``, ``rank`` (its place in ``kinds``) and ``id``, null if there is none.

    Rows without a valid 20-digit time are left out on both sides.
    """
    sent = transfers.select(
        F.col("srcacct").alias("_account"), F.unix_micros(field0_instant(F.col("timestamp"))).alias("_us"),
        F.struct("timestamp", "srcacct", "destacct", "amount").alias("_transfer"))
    kind = ascii_upper_trim(F.col("action"))
    done = actions.where(kind.isin(*kinds)).select(
        F.col("accountnumber").alias("_account"), F.unix_micros(field0_instant(F.col("id"))).alias("_us"),
        F.array_position(F.array(*map(F.lit, kinds)), kind).alias("rank"), "id").where("_us IS NOT NULL")
    done = done.select("_account", "_us", F.struct(F.col("_us").alias("us"), "rank", "id").alias("latest"))
    events = sent.where("_us IS NOT NULL").unionByName(done.distinct(), allowMissingColumns=True)
    return up_to_now(events, "_account", "_us", {"latest": "max"}) \
        .where("_transfer IS NOT NULL").select("_transfer.*", "_us", "latest")


def transfers_after_change(transfers: DataFrame, actions: DataFrame,
                           horizon_seconds: int = 86_400,
                           kinds: tuple[str, ...] = CREDENTIAL_CHANGES) -> DataFrame:
    """``timestamp, srcacct, destacct, amount, change_id`` for every
    transfer row with a change of one of ``kinds`` on ``srcacct`` at or
    before it and at most ``horizon_seconds`` earlier; ``change_id`` is the
    greatest such change id."""
    return (
        with_latest_action(transfers, actions, kinds)
        .where(F.col("_us") - F.col("latest.us") <= int(horizon_seconds) * 1_000_000)
        .select("timestamp", "srcacct", "destacct", "amount", F.col("latest.id").alias("change_id"))
    )


def transfers_while_blocked(transfers: DataFrame, actions: DataFrame) -> DataFrame:
    """``timestamp, srcacct, destacct, amount, blocked_by, block_time`` for every
    transfer row sent while the latest blocking action on ``srcacct`` was a
    freeze or a closure."""
    return (
        with_latest_action(transfers, actions, BLOCKING)
        .where(F.col("latest.rank") > 1)
        .select("timestamp", "srcacct", "destacct", "amount",
                F.get(F.array(*map(F.lit, BLOCKING)), (F.col("latest.rank") - 1).cast("int")).alias("blocked_by"),
                F.timestamp_micros("latest.us").alias("block_time"))
    )
