"""How unusual each transfer is for its source account.

Two signals, both relative to the account's own history in the table:

- ``amount_zscore``: how many standard deviations the amount lies from the
  account's mean amount (0 when the account has a single amount);
- ``destination_share``: the share of the account's transfers that went to
  this destination; a first-time or rare destination has a small share.

``score = |amount_zscore| + (1 - destination_share)``, higher is more
unusual.  Per-account and per-pair statistics are written before they are
joined back to the rows: the planner then knows their size and broadcasts them
only if it is small, and a join of plain scans is one that adaptive execution
can split at a hot account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import stored


def score_transfers(transfers: DataFrame) -> DataFrame:
    """The transfer rows with ``account_transfers, amount_zscore,
    destination_transfers, destination_share, score``."""
    amount = F.col("amount").cast("double")
    per_account = stored(transfers.groupBy("srcacct").agg(
        F.count(F.lit(1)).alias("account_transfers"),
        F.avg(amount).alias("_mean"),
        F.stddev_pop(amount).alias("_sd"),
    ), "account-statistics")
    per_pair = stored(transfers.groupBy("srcacct", "destacct").agg(
        F.count(F.lit(1)).alias("destination_transfers")), "pair-statistics")
    # No broadcast hint: the statistics grow with the number of accounts, so
    # adaptive execution decides from their measured size.
    joined = transfers.join(per_account, "srcacct").join(per_pair, ["srcacct", "destacct"])
    z = F.when(F.col("_sd") > 0, (amount - F.col("_mean")) / F.col("_sd")).otherwise(F.lit(0.0))
    share = F.col("destination_transfers") / F.col("account_transfers")
    return (
        joined.withColumn("amount_zscore", z)
        .withColumn("destination_share", share)
        .withColumn("score", F.abs(F.col("amount_zscore")) + (F.lit(1.0) - F.col("destination_share")))
        .select(*transfers.columns, "account_transfers", "amount_zscore",
                "destination_transfers", "destination_share", "score")
    )
