"""Keeping rows by a computed column without computing it twice.

Catalyst pushes a filter below the projection that computes the columns it
tests and copies their expressions into it.  For a cheap column that is a
win; for a parsed JSON document, a decoded payload or a split line it means
the work is done once in the filter and again in the projection.  Rows kept
by a generator that emits zero or one row per input are decided where the
column is computed, once.  Use it only for tests on computed columns; tests
on stored columns should stay ordinary filters, so that they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_rows(frame: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``frame`` for which ``condition`` is true."""
    row_type = T.StructType(frame.schema.fields)
    row = F.struct(*[F.col(f"`{c}`") for c in frame.columns])
    kept = F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type)))
    return frame.select(F.inline(kept))
