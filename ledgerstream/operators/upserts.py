"""Replacing rows by key in a table that a stream keeps current.

A streaming aggregate in ``update`` output mode emits, per micro-batch, the
new values of the keys that changed.  ``replace_by_key`` writes them into a
table: stored rows of those keys are dropped, the new rows added, and the
result written as a new version folder that the catalog table is repointed
to, so readers see either the old or the new version.  Replaying a batch
writes the same values again, which changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(updates: DataFrame, table: str, keys: list[str], folder: str) -> None:
    """Upsert ``updates`` into ``table`` by ``keys`` (creating the table on
    the first call); ``folder`` holds the table's versions."""
    spark = updates.sparkSession
    if spark.catalog.tableExists(table):
        current = spark.table(table).select(*updates.columns)
        changed = updates.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys))
        kept = current.join(changed, same, "left_anti")
        merged = kept.unionByName(updates)
    else:
        merged = updates
    version = f"{folder.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")


def start_keyed_table(aggregate_stream: DataFrame, table: str, keys: list[str], folder: str,
                      checkpoint: str, available_now: bool = False):
    """Keep ``table`` equal to a streaming aggregate's current result: run
    it in ``update`` mode and replace the changed keys after each batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_by_key(batch, table, keys, folder)

    writer = (aggregate_stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
