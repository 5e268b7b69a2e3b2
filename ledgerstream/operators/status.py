"""Latest action per account, kept up to date by merge.

The status holds one row per account: its greatest id and the action, action id
and actor of a row with that id.  Merging is idempotent, and does not depend on the order
of merges: a row gives way only to one with a greater id.

A merge writes the latest action of the accounts it touches, nothing else.  Readers use a
view that takes the latest of all merges; a filter on accounts reaches the stored
files.  When the changes outnumber the rows they apply to, they are folded into one row per
account, so each row is rewritten a few times at most however often merges happen, and
readers never go through more than twice the rows of the status.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstream.functions import field0_instant, slot_start

STATUS_COLUMNS = ["accountnumber", "last_id", "action", "actionid", "actionby"]
#: Merges are folded when there are this many, so that small ones do not leave small files for long.
MOST_MERGES = 50

_LATEST = """
SELECT accountnumber, latest.last_id, latest.action, latest.actionid, latest.actionby
FROM (SELECT accountnumber, max(struct(last_id, -merge AS earlier, action, actionid, actionby)) AS latest
      FROM {changes} GROUP BY accountnumber)"""


def latest_per_account(actions: DataFrame) -> DataFrame:
    """One row per account, with its greatest ``id``."""
    best = F.max(F.struct(F.col("id").alias("last_id"), "action", "actionid", "actionby"))
    return (
        actions.where(F.col("accountnumber").isNotNull() & F.col("id").isNotNull())
        .groupBy("accountnumber").agg(best.alias("s"))
        .select("accountnumber", "s.last_id", "s.action", "s.actionid", "s.actionby")
    )


def _merges(spark: SparkSession, changes: str) -> list[int]:
    return sorted(int(row[0].rpartition("=")[2]) for row in spark.sql(f"SHOW PARTITIONS {changes}").collect())


def _add(rows: DataFrame, changes: str, folder: str) -> None:
    """Store rows as the next merge; readers see all of them or none."""
    spark = rows.sparkSession
    path = f"{folder.rstrip('/')}/_merge-{uuid.uuid4().hex}"  # readers by path skip such names
    rows.write.parquet(path)
    spark.sql(f"ALTER TABLE {changes} ADD PARTITION (merge = {max(_merges(spark, changes), default=0) + 1}) "
              f"LOCATION '{path}'")
    spark.catalog.refreshTable(changes)


def merge_status(updates: DataFrame, table: str, folder: str) -> None:
    """Upsert account actions into the status view ``table``, creating it on the first
    merge.  The merges are kept in ``folder``, as the table ``<table>_changes``."""
    spark, changes = updates.sparkSession, f"{table}_changes"
    new = latest_per_account(updates)
    if not spark.catalog.tableExists(changes):
        columns = ", ".join(f"{name} {kind}" for name, kind in new.dtypes)
        spark.sql(f"CREATE TABLE {changes} ({columns}, merge INT) USING parquet PARTITIONED BY (merge) "
                  f"LOCATION '{folder}'")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {_LATEST.format(changes=changes)}")
    _add(new, changes, folder)
    fold_status(spark, table, folder)


def fold_status(spark: SparkSession, table: str, folder: str, most: int = MOST_MERGES) -> None:
    """Replace the merges of a status by one, if there are more than ``most`` or the later
    ones hold more rows than the first."""
    changes = f"{table}_changes"
    merges = _merges(spark, changes)
    if len(merges) < 2:
        return
    rows = spark.table(changes).agg(F.count_if(F.col("merge") == merges[0]).alias("first"), F.count("*").alias("all")).first()
    if len(merges) > most or rows["all"] > 2 * rows["first"]:
        _add(spark.table(table), changes, folder)
        # What was folded only repeats what the new merge says, so it may go at any time.
        spark.sql(f"ALTER TABLE {changes} DROP IF EXISTS " + ", ".join(f"PARTITION (merge = {m})" for m in merges))
        spark.catalog.refreshTable(changes)


def start_status_merge(actions_stream: DataFrame, table: str, folder: str, checkpoint: str,
                       available_now: bool = False):
    """Keep the status current from a stream of typed account rows.
    A replayed micro-batch re-merges rows already merged, which changes
    nothing."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_status(batch, table, folder)

    writer = actions_stream.writeStream.foreachBatch(merge_batch) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def status_history(actions: DataFrame, slot_seconds: int = 60) -> DataFrame:
    """Type-2 history of each account's status: one row per account and
    distinct action time (read from the 20-digit id), with the action,
    action id and actor of that time (the greatest such row when several
    share it), ``valid_from`` that time and ``valid_to`` the account's next
    action time (NULL for the current status).  Rows without a valid time
    are left out.

    The next time is found without ordering a whole account in one task:
    within each account and short slot a window gives the next time; the last
    time of a slot takes the first time of the account's next non-empty
    slot, found by ordering one summary row per slot.
    """
    slot_us = int(slot_seconds) * 1_000_000
    versions = (
        actions.select("accountnumber", field0_instant(F.col("id")).alias("valid_from"),
                       F.struct("id", "action", "actionid", "actionby").alias("s"))
        .where(F.col("valid_from").isNotNull() & F.col("accountnumber").isNotNull())
        .groupBy("accountnumber", "valid_from").agg(F.max("s").alias("s"))
        .withColumn("_slot", slot_start(F.unix_micros("valid_from"), slot_us))
    )
    within = Window.partitionBy("accountnumber", "_slot").orderBy("valid_from")
    with_next = versions.withColumn("_next", F.lead("valid_from").over(within))
    firsts = versions.groupBy("accountnumber", "_slot").agg(F.min("valid_from").alias("_first"))
    across = Window.partitionBy("accountnumber").orderBy("_slot")
    next_slot = firsts.select("accountnumber", "_slot",
                              F.lead("_first").over(across).alias("_next_slot_first"))
    return (
        with_next.join(next_slot, ["accountnumber", "_slot"])
        .select("accountnumber", "valid_from",
                F.coalesce("_next", "_next_slot_first").alias("valid_to"),
                F.col("s.id").alias("id"), F.col("s.action").alias("action"),
                F.col("s.actionid").alias("actionid"), F.col("s.actionby").alias("actionby"))
    )
