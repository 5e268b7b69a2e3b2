"""Accounts that are used from one network address at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant, slot_start
from ledgerstream.session import stored


def account_uses(transfers: DataFrame, actions: DataFrame) -> DataFrame:
    """``account, ipaddress, at``: distinct uses with an address and a valid time, in
    epoch microseconds."""
    at = lambda c: F.unix_micros(field0_instant(F.col(c))).alias("at")
    return transfers.select(F.col("srcacct").alias("account"), F.col("ipaddr").alias("ipaddress"), at("timestamp")) \
        .unionByName(actions.select(F.col("accountnumber").alias("account"), "ipaddress", at("id"))) \
        .where("ipaddress <> '' AND account IS NOT NULL AND at IS NOT NULL").distinct()


def used_together(uses: DataFrame, apart_seconds: int = 1800) -> DataFrame:
    """``account_a, account_b, ipaddress, first_at, closest_seconds``: pairs of accounts with
    uses from one address at most ``apart_seconds`` apart.

    Time is cut into slots of that length.  Uses that meet lie in the same slot or in two
    that follow each other, so each one is compared with those of two slots.
    """
    apart = apart_seconds * 1_000_000
    uses = stored(uses.withColumn("slot", slot_start(F.col("at"), apart)), "account-uses")
    several = uses.groupBy("ipaddress").agg((F.min("account") != F.max("account")).alias("several")).where("several")
    uses = stored(uses.join(several.select("ipaddress"), "ipaddress", "left_semi"), "shared-addresses")
    later = uses.select("ipaddress", F.col("account").alias("other"), F.col("at").alias("then"),
                        F.explode(F.array(F.col("slot"), F.col("slot") - apart)).alias("slot"), F.col("slot").alias("own"))
    distance = F.abs(F.col("then") - F.col("at"))
    return uses.join(later, ["ipaddress", "slot"]) \
        .where((F.col("account") != F.col("other")) & (distance <= apart)
               & ((F.col("own") > F.col("slot")) | (F.col("account") < F.col("other")))) \
        .groupBy(F.least("account", "other").alias("account_a"), F.greatest("account", "other").alias("account_b"), "ipaddress") \
        .agg(F.timestamp_micros(F.min(F.least("at", "then"))).alias("first_at"), (F.min(distance) / 1e6).alias("closest_seconds"))
