"""Features of transfers for fraud models: recent pace, new payees, new addresses.

Nothing later than a transfer affects its row.  The pace within a horizon is the
difference of two running totals, so no window over a busy account's rows is
held anywhere; first uses are minima that combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant
from ledgerstream.operators.running import up_to_now
from ledgerstream.session import stored


def recent_pace(transfers: DataFrame, horizon_seconds: int = 86_400) -> DataFrame:
    """``srcacct, _us, sent, total``: per account and transfer time ``_us``, the transfers
    later than the horizon before it and not later than it, and their amounts."""
    moments = transfers.groupBy("srcacct", "_us").agg(F.count(F.lit(1)).alias("sent"), F.sum("amount").alias("total"))
    nothing = [F.lit(0).cast("bigint").alias("sent"), F.lit(0).cast("decimal(38,9)").alias("total")]
    ends = moments.select("srcacct", "_us", F.col("_us").alias("_of"), "sent", "total")
    starts = moments.select("srcacct", (F.col("_us") - horizon_seconds * 1_000_000).alias("_us"),
                            F.col("_us").alias("_of"), *nothing)
    running = up_to_now(ends.unionByName(starts), "srcacct", "_us", {"sent": "sum", "total": "sum"})
    at_end = F.col("_us") == F.col("_of")
    signed = lambda c: F.sum(F.when(at_end, F.col(c)).otherwise(-F.col(c))).alias(c)
    return running.groupBy("srcacct", F.col("_of").alias("_us")).agg(signed("sent"), signed("total"))


def transfer_features(transfers: DataFrame, actions: DataFrame, horizon_seconds: int = 86_400) -> DataFrame:
    """One row per distinct transfer with a valid time: how many transfers its account
    sent within the horizon and their sum, whether the account never paid
    this payee before, and whether it was never used from this network
    address before (null without an address)."""
    time = lambda c: F.unix_micros(field0_instant(F.col(c))).alias("_us")
    sent = stored(transfers.distinct().select(
        "timestamp", "srcacct", "destacct", "amount", "ipaddr", time("timestamp")).where("_us IS NOT NULL"),
        "distinct-transfers")
    # Written first, so that joins can split busy accounts.
    pace = stored(recent_pace(sent, horizon_seconds), "transfer-pace")
    payees = stored(sent.groupBy("srcacct", "destacct").agg(F.min("_us").alias("_first_paid")), "first-payments")
    used = sent.select("srcacct", "ipaddr", "_us").unionByName(actions.select(
        F.col("accountnumber").alias("srcacct"), F.col("ipaddress").alias("ipaddr"), time("id")))
    addresses = stored(used.where("ipaddr <> '' AND _us IS NOT NULL").groupBy("srcacct", "ipaddr").agg(
        F.min("_us").alias("_first_used")), "first-uses")
    return (
        sent.join(pace, ["srcacct", "_us"]).join(payees, ["srcacct", "destacct"])
        .join(addresses, ["srcacct", "ipaddr"], "left")
        .select("timestamp", "srcacct", "destacct", "amount",
                F.col("sent").alias("sent_24h"), F.col("total").cast("decimal(38,9)").alias("amount_24h"),
                (F.col("_first_paid") == F.col("_us")).alias("new_payee"),
                (F.col("_first_used") == F.col("_us")).alias("new_address"))
    )
