"""Approximate summaries for very large transfer tables.

Distinct counts use Spark's theta sketch and quantiles its
mergeable quantile summaries; both combine partially before the shuffle and
keep a fixed-size state per group.  Heavy hitters are exact in batch (a
partial-aggregated count) and, on a stream, a Misra-Gries summary of at most
``k`` counters merged into a small table after each micro-batch.
"""

from __future__ import annotations

import math
import uuid


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.functions import ascii_upper_trim, field0_date


def approx_distinct_per_day(transfers: DataFrame, column: str = "srcacct",
                            log_entries: int = 14) -> DataFrame:
    """Per day written in field 0: estimated distinct ``column`` values;
    rows without a valid date are left out.

    One theta sketch per day keeps the ``2 ** log_entries`` smallest hashes,
    so days with fewer distinct values are exact and larger ones within about
    one percent, all from a single pass.
    """
    return (transfers.withColumn("day", field0_date(F.col("timestamp")))
            .where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.theta_sketch_agg(F.col(column), log_entries).alias("_sketch"))
            .select("day", F.theta_sketch_estimate("_sketch").cast("double").alias("est_accounts")))


def approx_quantiles_by_action(transfers: DataFrame,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """Per normalised action: exact row count and approximate amount
    quantiles (rank error at most ``1/accuracy`` of the rows)."""
    names = ["p" + f"{q * 100:g}".replace(".", "_") for q in quantiles]
    approx = F.percentile_approx(F.col("amount").cast("double"), list(quantiles), accuracy)
    agg = transfers.groupBy(ascii_upper_trim(F.col("action")).alias("action")).agg(
        F.count(F.lit(1)).alias("transfers"), approx.alias("_q"))
    return agg.select("action", "transfers",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(transfers: DataFrame, column: str = "srcacct",
                  support: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of all rows, with their exact
    counts as ``est_transfers``.  The count is a partial-aggregated group-by;
    the total comes from a one-row aggregate joined by broadcast."""
    counts = transfers.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    total = transfers.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_c") >= F.lit(support) * F.col("_n"))
        .select(column, F.col("_c").cast("double").alias("est_transfers"))
    )


def summary_size(error: float) -> int:
    """Counters a Misra-Gries summary needs so that every estimate is within
    ``error`` times the row count (it undercounts by at most n / (k + 1))."""
    return math.ceil(1.0 / error)


def merge_counter_summary(summary: DataFrame, counts: DataFrame, k: int,
                          column: str = "srcacct") -> DataFrame:
    """Merge per-value counts into a Misra-Gries summary of at most ``k``
    counters: add counters, subtract the (k+1)-th largest and keep the
    positive ones.  Both inputs are ``column, count``; so is the result.
    Merging summaries keeps the error bound (Agarwal et al., "Mergeable
    Summaries", PODS 2012)."""
    merged = summary.unionByName(counts).groupBy(column).agg(F.sum("count").alias("count"))
    top = merged.orderBy(F.col("count").desc(), F.col(column)).limit(k + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)).alias("_cut"))
    return (
        top.crossJoin(F.broadcast(cut))
        .select(column, (F.col("count") - F.col("_cut")).alias("count"))
        .where(F.col("count") > 0)
    )


def start_heavy_hitter_summary(transfers_stream: DataFrame, table: str, folder: str,
                               checkpoint: str, error: float = 0.0025,
                               column: str = "srcacct", available_now: bool = False):
    """Maintain a heavy-hitter summary of a transfer stream in ``table``
    (``column, count`` plus one row with ``column`` NULL holding the total).

    Each micro-batch is counted with a partial-aggregated group-by and merged
    into the summary, which never holds more than ``k = 1/error`` counters.
    Estimates undercount by at most ``error`` times the total; report values
    whose estimate reaches ``support - error`` of the total.  The summary
    remembers its last batch and belongs to one checkpoint.
    """
    k = summary_size(error)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        counts = batch.groupBy(column).agg(F.count(F.lit(1)).alias("count")) \
            .where(F.col(column).isNotNull())
        total = batch.agg(F.count(F.lit(1)).alias("count")) \
            .select(F.lit(None).cast("string").alias(column), "count")
        if spark.catalog.tableExists(table):
            stored = spark.table(table)
            if stored.agg(F.max("batch_id")).first()[0] >= batch_id:
                return  # replayed after a crash; its rows are already counted
            stored = stored.drop("batch_id")
            old = stored.where(F.col(column).isNotNull())
            old_total = stored.where(F.col(column).isNull())
        else:
            old = counts.limit(0)
            old_total = total.limit(0)
        new_total = old_total.unionByName(total).groupBy(column).agg(F.sum("count").alias("count"))
        summary = merge_counter_summary(old, counts, k, column).unionByName(new_total) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        version = f"{folder.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        summary.write.parquet(version)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")

    writer = transfers_stream.writeStream.foreachBatch(merge_batch) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def heavy_hitters_from_summary(summary: DataFrame, support: float = 0.01,
                               error: float = 0.0025, column: str = "srcacct") -> DataFrame:
    """Report values of a stream summary whose estimate reaches
    ``support - error`` of the total."""
    total = summary.where(F.col(column).isNull()).select(F.col("count").alias("_n"))
    return (
        summary.where(F.col(column).isNotNull()).crossJoin(F.broadcast(total))
        .where(F.col("count") >= F.lit(support - error) * F.col("_n"))
        .select(column, F.col("count").cast("double").alias("est_transfers"))
    )
