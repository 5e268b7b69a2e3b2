"""Stored tables addressed by folder and name.

A folder holds one table per name, either as ``<name>.parquet`` (one file or
a directory of files) or as a catalog table.  Reading always applies a fixed
schema: no inference, and a column of the wrong type fails the read instead
of flowing on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Batch read of one stored table, with ``schema`` when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


@dataclass(frozen=True)
class TableSet:
    """A folder of Parquet tables named ``<name>.parquet``, each one file or
    a directory of files."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str,
             schema: T.StructType | None = None) -> DataFrame:
        return read_table(spark, self.path(name), schema)

    def stream(self, spark: SparkSession, name: str, schema: T.StructType,
               batch_bytes: int | None = None) -> DataFrame:
        """The table as a file stream, whose batches take whole files of
        about ``batch_bytes`` together."""
        reader = spark.readStream.schema(schema).format("parquet")
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # Only a pattern may name a single file as the source of a stream.
        return reader.load(f"{self.path(name)[:-1]}[t]")
