"""Both feeds as one dated history per account, and its daily balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import ascii_upper_trim, field0_instant, utc_date

TIMELINE_COLUMNS = ["account", "event_time", "entry", "action", "counterparty", "amount", "actionid",
                    "actionby", "ipaddress"]


def timeline_entries(transfers: DataFrame, actions: DataFrame) -> DataFrame:
    """The entries of every distinct activity: one for an account action, and one for
    each side of a transfer.  ``event_time`` is null where field 0 is no valid time;
    ``time_id`` is its text."""
    sides = F.explode(F.array(
        F.struct(F.lit("sent").alias("entry"), F.col("srcacct").alias("account"), F.col("destacct").alias("counterparty")),
        F.struct(F.lit("received").alias("entry"), F.col("destacct").alias("account"), F.col("srcacct").alias("counterparty"))))
    moved = transfers.distinct().select("*", sides.alias("_side")).select(
        "_side.*", F.col("timestamp").alias("time_id"), ascii_upper_trim(F.col("action")).alias("action"),
        "amount", F.col("ipaddr").alias("ipaddress"))
    done = actions.distinct().select(
        F.lit("action").alias("entry"), F.col("accountnumber").alias("account"), F.col("id").alias("time_id"),
        ascii_upper_trim(F.col("action")).alias("action"), "actionid",
        ascii_upper_trim(F.col("actionby")).alias("actionby"), "ipaddress")
    return moved.unionByName(done, allowMissingColumns=True).withColumn("event_time", field0_instant(F.col("time_id")))


def write_timeline(transfers: DataFrame, actions: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the timeline, partitioned by UTC ``day``, and the entries without a valid
    time to the new ``folder``; returns both tables.

    A rerun writes another folder in full, so each has one copy of every entry.
    """
    entries = timeline_entries(transfers, actions)
    day = utc_date(F.col("event_time"))
    # Adaptive execution splits busy days and joins quiet ones, so that tasks are of one size.
    (entries.where("event_time IS NOT NULL").select(*TIMELINE_COLUMNS, day.alias("day"))
     .hint("rebalance", F.col("day"))
     .write.partitionBy("day").parquet(f"{folder}/timeline"))
    entries.where("event_time IS NULL").drop("event_time").write.parquet(f"{folder}/quarantine")
    read = transfers.sparkSession.read
    return read.parquet(f"{folder}/timeline"), read.parquet(f"{folder}/quarantine")


def daily_balances(transfers: DataFrame) -> DataFrame:
    """``account, day, paid_in, paid_out, closing_balance`` for each day an account moved
    money, over distinct transfers with a valid time, starting from zero."""
    zero = F.lit(0).cast("decimal(38,9)")
    sides = F.explode(F.array(
        F.struct(F.col("srcacct").alias("account"), zero.alias("paid_in"), F.col("amount").alias("paid_out"),
                 (-F.col("amount")).alias("net")),
        F.struct(F.col("destacct").alias("account"), F.col("amount").alias("paid_in"), zero.alias("paid_out"),
                 F.col("amount").alias("net"))))
    days = (
        transfers.distinct().select(utc_date(field0_instant(F.col("timestamp"))).alias("day"), sides.alias("_side"))
        .where("day IS NOT NULL").groupBy("_side.account", "day")
        .agg(F.sum("_side.paid_in").alias("paid_in"), F.sum("_side.paid_out").alias("paid_out"),
             F.sum("_side.net").alias("closing_balance"))
    )
    so_far = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("closing_balance", F.sum("closing_balance").over(so_far))
