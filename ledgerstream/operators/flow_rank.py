"""Accounts ranked by the money that flows to them.

An account passes its score on to those it pays, in proportion to the amounts.  Where
a score has nowhere to go, it is spread over all accounts; that only scales all scores alike, so it is left
out and the result is scaled to a sum of one.  What remains is a series whose terms are
followed until those left out cannot change any score by more than ``tolerance``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerstream.session import work_folder


def flow_rank(transfers: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``account, score`` for every account of distinct transfers."""
    spark = transfers.sparkSession
    folder = work_folder(spark, "flow-rank")
    transfers = transfers.distinct()
    paid = transfers.where((F.col("amount") > 0) & (F.col("srcacct") != F.col("destacct"))) \
        .groupBy("srcacct", "destacct").agg(F.sum("amount").cast("double").alias("amount"))
    paid.write.parquet(f"{folder}/paid")
    paid = spark.read.parquet(f"{folder}/paid")
    totals = paid.groupBy("srcacct").agg(F.sum("amount").alias("total"))
    paid.join(totals, "srcacct").select(F.col("srcacct").alias("account"), F.col("destacct").alias("to"),
                                        (F.col("amount") / F.col("total") * damping).alias("share")) \
        .write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    term = transfers.select(F.explode(F.array("srcacct", "destacct")).alias("account")) \
        .where("account IS NOT NULL").distinct().withColumn("score", F.lit(1.0))
    step, left = 0, float("inf")
    while left * damping / (1 - damping) > tolerance:
        counts = Observation()
        term.observe(counts, F.coalesce(F.sum("score"), F.lit(0.0)).alias("left")) \
            .write.parquet(f"{folder}/terms/step={step}")
        left = counts.get["left"]
        term = spark.read.parquet(f"{folder}/terms/step={step}").join(shares, "account") \
            .groupBy(F.col("to").alias("account")).agg(F.sum(F.col("score") * F.col("share")).alias("score"))
        step += 1
    scores = spark.read.schema("account string, score double").parquet(f"{folder}/terms") \
        .groupBy("account").agg(F.sum("score").alias("score"))
    return scores.crossJoin(F.broadcast(scores.agg(F.sum("score").alias("all")))) \
        .select("account", (F.col("score") / F.col("all")).alias("score"))
