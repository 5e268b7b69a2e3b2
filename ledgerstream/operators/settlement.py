"""What banks owe each other, from the bank codes in account numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant, utc_date
from ledgerstream.session import stored

#: Country, two check digits, the bank's code and 14 digits.
_ACCOUNT_NUMBER = r"\A[A-Z]{2}[0-9]{2}([A-Z]{4})[0-9]{14}\z"


def bank_code(account: Column) -> Column:
    """The bank's code in an account number; null for any other text."""
    return F.nullif(F.regexp_extract(account, _ACCOUNT_NUMBER, 1), F.lit(""))


def interbank_settlement(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The settlement ``day, bank_a, bank_b, a_to_b, b_to_a, net_payer, net_amount`` per day and
    pair of banks, and the transfers set aside with a ``reason``.  Distinct transfers
    count; those within a bank do not."""
    day = utc_date(field0_instant(F.col("timestamp")))
    sent = transfers.distinct().withColumns({"day": day, "payer": bank_code(F.col("srcacct")), "payee": bank_code(F.col("destacct"))})
    reason = F.when(F.col("payer").isNull(), "bad_source_account").when(F.col("payee").isNull(), "bad_destination_account") \
        .when(F.col("day").isNull(), "bad_time")
    sent = stored(sent.withColumn("reason", reason), "settlement")
    from_a = F.col("payer") < F.col("payee")
    total = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast("decimal(38,9)")
    pairs = sent.where("reason IS NULL AND payer <> payee") \
        .groupBy("day", F.least("payer", "payee").alias("bank_a"), F.greatest("payer", "payee").alias("bank_b")) \
        .agg(total(from_a).alias("a_to_b"), total(~from_a).alias("b_to_a"),
             # Summed, as a difference of two sums would lose a digit of its scale.
             F.abs(F.sum(F.when(from_a, F.col("amount")).otherwise(-F.col("amount")))).cast("decimal(38,9)").alias("net_amount"))
    payer = F.when(F.col("a_to_b") > F.col("b_to_a"), F.col("bank_a")).when(F.col("a_to_b") < F.col("b_to_a"), F.col("bank_b"))
    return (pairs.select("day", "bank_a", "bank_b", "a_to_b", "b_to_a", payer.alias("net_payer"), "net_amount"),
            sent.where("reason IS NOT NULL").select(*transfers.columns, "reason"))
