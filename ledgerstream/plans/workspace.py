"""A writable copy of the target tables for one job run.

Jobs that write need targets they may change.  A :class:`Workspace` is a
fresh database in a new folder under the session's checkpoint folder; it
holds managed copies of the targets (existing rows under load id
``preexisting``), the job's stream checkpoints and nothing else.  The input
folder is only read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstream.operators.upserts import start_keyed_table
from ledgerstream.schemas import LOAD_COLUMNS
from ledgerstream.session import work_folder
from ledgerstream.sources import read_table

PREEXISTING = "preexisting"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass
class Workspace:
    spark: SparkSession
    folder: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "Workspace":
        folder = work_folder(spark, purpose)
        database = f"ws_{purpose}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}/db'")
        return cls(spark, folder, database)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def create_table(self, name: str, schema: T.StructType, managed: bool = True) -> str:
        """An empty target; ``managed`` adds the load partition columns."""
        table = self.table(name)
        columns = _ddl(schema)
        if managed:
            columns += ", " + _ddl(LOAD_COLUMNS)
            partition = " PARTITIONED BY (load_id, batch_id)"
        else:
            partition = ""
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{partition} "
                       f"LOCATION '{self.path(name)}'")
        return table

    def copy_table(self, name: str, source_path: str, schema: T.StructType,
                   managed: bool = True) -> str:
        """A target holding every row of the stored table at ``source_path``."""
        table = self.create_table(name, schema, managed)
        view = f"_ledgerstream_copy_{uuid.uuid4().hex[:8]}"
        read_table(self.spark, source_path, schema).createOrReplaceTempView(view)
        columns = ", ".join(f"`{f.name}`" for f in schema.fields)
        try:
            if managed:
                self.spark.sql(f"INSERT INTO {table} PARTITION (load_id = '{PREEXISTING}', "
                               f"batch_id = 0) SELECT {columns} FROM {view}")
            else:
                self.spark.sql(f"INSERT INTO {table} SELECT {columns} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)
        return table

    def copy_spread(self, name: str, rows: DataFrame, by: Column, parts: int = 16) -> str:
        """A target holding ``rows``, spread over ``parts`` batches by the hash of a column."""
        table = self.create_table(name, rows.schema)
        rows.select("*", F.lit(PREEXISTING).alias("load_id"), F.pmod(F.xxhash64(by), F.lit(parts)).alias("batch_id")) \
            .repartition("batch_id").write.insertInto(table)
        self.spark.catalog.refreshTable(table)
        return table


def keyed_result(aggregate_stream: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """The table that a streaming aggregate keeps current by ``keys``, once the
    stream has read what is there."""
    spark = aggregate_stream.sparkSession
    ws = Workspace.create(spark, purpose)
    table = ws.create_table("result", aggregate_stream.schema, managed=False)
    start_keyed_table(aggregate_stream, table, keys, ws.path("versions"), ws.path("checkpoint"),
                      available_now=True).awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)


def appended_result(stream: DataFrame, purpose: str) -> DataFrame:
    """The rows that a stream has appended to files once it has read what is there."""
    ws = Workspace.create(stream.sparkSession, purpose)
    stream.writeStream.format("parquet").option("path", ws.path("result")) \
        .option("checkpointLocation", ws.path("checkpoint")).trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(ws.path("result"))
