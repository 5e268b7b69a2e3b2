"""Analyses of the typed transfer and account tables.

All are declarative aggregations: Spark combines partial aggregates before
the shuffle, so a hot account (a payroll account can send a tenth of all
transfers) costs one small partial row per task instead of a huge group in
one task.  Sums of amounts stay exact in ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import ascii_upper_trim, field0_date


# --- transfers -------------------------------------------------------------

def volume_by_source_account(transfers: DataFrame) -> DataFrame:
    """Per ``srcacct``: rows sent, exact total amount and distinct
    destinations."""
    return transfers.groupBy("srcacct").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("destacct").alias("destinations"),
    )


def top_source_accounts(transfers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source accounts with the largest total amount, ties broken
    by account text; ``rank`` from 1.  Spark plans the ``orderBy`` +
    ``limit`` as a per-task top-k merged once, never a global sort."""
    totals = transfers.groupBy("srcacct").agg(F.sum("amount").alias("total_amount"))
    top = totals.orderBy(F.col("total_amount").desc(), F.col("srcacct").asc()).limit(k)
    order = Window.orderBy(F.col("total_amount").desc(), F.col("srcacct").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "srcacct", "total_amount")


def daily_totals_by_action(transfers: DataFrame) -> DataFrame:
    """Per day written in field 0 and normalised action: count and total."""
    return transfers.groupBy(
        field0_date(F.col("timestamp")).alias("day"),
        ascii_upper_trim(F.col("action")).alias("action"),
    ).agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("total_amount"))


def totals_by_account_pair(transfers: DataFrame) -> DataFrame:
    """Per ordered (source, destination) pair: count and total."""
    return transfers.groupBy("srcacct", "destacct").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("total_amount"))


def self_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers whose source and destination are the same account text."""
    return transfers.where(F.col("srcacct") == F.col("destacct"))


def amount_sign_by_action(transfers: DataFrame) -> DataFrame:
    """Per normalised action: how many amounts are negative, zero, positive."""
    amount = F.col("amount")
    counts = transfers.groupBy(ascii_upper_trim(F.col("action")).alias("action")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(amount < 0).alias("negative"),
        F.count_if(amount == 0).alias("zero"),
    )
    return counts.withColumn(
        "positive", F.col("transfers") - F.col("negative") - F.col("zero"))


def customer_name_variants(transfers: DataFrame) -> DataFrame:
    """Source accounts whose rows carry two or more distinct names."""
    return (
        transfers.groupBy("srcacct")
        .agg(F.count_distinct("customername").alias("names"),
             F.count(F.lit(1)).alias("transfers"))
        .where(F.col("names") >= 2)
    )


# --- account actions -------------------------------------------------------

def addresses_per_account(actions: DataFrame) -> DataFrame:
    """Per account: actions and distinct non-empty network addresses."""
    ip = F.col("ipaddress")
    return actions.groupBy("accountnumber").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.when(ip != "", ip)).alias("addresses"),
    )


def shared_addresses(actions: DataFrame) -> DataFrame:
    """Non-empty addresses used on two or more distinct accounts."""
    return (
        actions.where(F.col("ipaddress") != "")
        .groupBy("ipaddress")
        .agg(F.count_distinct("accountnumber").alias("accounts"),
             F.count(F.lit(1)).alias("actions"))
        .where(F.col("accounts") >= 2)
    )


def actions_by_actor(actions: DataFrame) -> DataFrame:
    """Counts per normalised (actionby, action)."""
    return actions.groupBy(
        ascii_upper_trim(F.col("actionby")).alias("actionby"),
        ascii_upper_trim(F.col("action")).alias("action"),
    ).agg(F.count(F.lit(1)).alias("actions"))


def null_actionid_rate(actions: DataFrame) -> DataFrame:
    """Per normalised action: rows, rows with NULL action id and the share."""
    return (
        actions.groupBy(ascii_upper_trim(F.col("action")).alias("action"))
        .agg(F.count(F.lit(1)).alias("actions"),
             F.count_if(F.col("actionid").isNull()).alias("null_actionid"))
        .withColumn("null_rate", F.col("null_actionid") / F.col("actions"))
    )


def first_and_last_action(actions: DataFrame) -> DataFrame:
    """Per account: smallest and greatest id (time order for 20-digit ids)
    and the number of actions."""
    return actions.groupBy("accountnumber").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count(F.lit(1)).alias("actions"),
    )
