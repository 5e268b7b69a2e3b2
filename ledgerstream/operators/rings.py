"""Money that returns to its sender through other accounts.

Chains of transfers are followed forward in time.  For each list of accounts only the
earliest time at which money can arrive matters, as a later one allows no more.  What is known
about ways back prunes the search: a chain is followed only while money can still be at its
first account within the transfers left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant
from ledgerstream.session import stored


def _ways_back(moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``end, first, latest``: when money must leave ``end`` to reach ``first`` in one
    transfer, and in up to two."""
    direct = stored(moves.groupBy(F.col("source").alias("end"), F.col("target").alias("first"))
                    .agg(F.max("at").alias("latest")), "direct-returns")
    through = moves.join(direct.withColumnRenamed("end", "target"), "target") \
        .where((F.col("at") < F.col("latest")) & (F.col("source") != F.col("first"))) \
        .select(F.col("source").alias("end"), "first", F.col("at").alias("latest"))
    return direct, stored(direct.unionByName(through).groupBy("end", "first").agg(F.max("latest").alias("latest")),
                          "returns")


def _further(chains: DataFrame, moves: DataFrame, back: DataFrame | None = None) -> DataFrame:
    """Chains with one more account; with ``back`` only those that can still return."""
    longer = chains.join(moves, (F.col("end") == F.col("source")) & (F.col("at") > F.col("arrived"))) \
        .where(~F.array_contains("accounts", F.col("target"))) \
        .groupBy("accounts", F.col("target").alias("end")).agg(F.min("at").alias("arrived")) \
        .select(F.concat("accounts", F.array("end")).alias("accounts"), "end", "arrived", F.col("accounts")[0].alias("first"))
    if back is not None:
        longer = longer.join(back, ["end", "first"]).where(F.col("latest") > F.col("arrived")).drop("latest")
    return stored(longer, "transfer-chains")


def returning_money(transfers: DataFrame) -> DataFrame:
    """``accounts, transfers, returned_at``: each list of three to five different accounts with a
    transfer of a positive amount from each to the next and from the last to the first, each later
    than the one before, and the earliest time of the last one."""
    moves = stored(
        transfers.where((F.col("amount") > 0) & (F.col("srcacct") != F.col("destacct")))
        .select(F.col("srcacct").alias("source"), F.col("destacct").alias("target"),
                F.unix_micros(field0_instant(F.col("timestamp"))).alias("at"))
        .where("at IS NOT NULL").distinct(), "moves")
    # Money that enters an account from which nothing goes on, or the reverse, is in no ring.
    moves = stored(moves.join(moves.select(F.col("source").alias("target")).distinct(), "target", "left_semi")
                   .join(moves.select(F.col("target").alias("source")).distinct(), "source", "left_semi"), "moves")
    direct, back = _ways_back(moves)
    start = moves.groupBy("source", "target").agg(F.min("at").alias("arrived")).select(
        F.array("source", "target").alias("accounts"), F.col("target").alias("end"), "arrived")
    three = _further(start, moves)
    four = _further(three, moves, back)
    chains = three.unionByName(four).unionByName(_further(four, moves, direct))
    return chains.join(moves, (F.col("end") == F.col("source")) & (F.col("first") == F.col("target"))
                       & (F.col("at") > F.col("arrived"))) \
        .groupBy("accounts").agg(F.min("at").alias("at")) \
        .select("accounts", F.size("accounts").alias("transfers"), F.timestamp_micros("at").alias("returned_at"))
