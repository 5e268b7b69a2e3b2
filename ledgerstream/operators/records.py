"""From lines to typed records.

``structure_lines`` turns a ``Lines`` frame into a ``Parsed`` frame: the
line's key columns, its seven typed fields, ``error`` and ``warning``.
``typed_rows`` keeps the clean rows in the target table's column order.
Both are narrow projections, safe on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstream.functions import line_fields, strict_decimal, strict_int
from ledgerstream.schemas import (
    ACCOUNT_FEED,
    BAD_ACTION_ID,
    BAD_AMOUNT,
    TOO_FEW_FIELDS,
    TRANSFER_FEED,
    Feed,
)

_FIELDS = "_fields"


def is_short(fields: Column, width: int = 7) -> Column:
    """True when a split line has fewer than ``width`` fields (NULL line
    included)."""
    return ~F.coalesce(F.size(fields) >= width, F.lit(False))


def is_short_line(line: Column, width: int = 7) -> Column:
    """True when a line has fewer than ``width`` fields, counted by commas
    after trailing commas are dropped, without splitting it (NULL line
    included)."""
    trimmed = F.rtrim(line, F.lit(","))
    commas = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(","), F.lit("")))
    return ~F.coalesce(commas >= width - 1, F.lit(False))


def structure_lines(lines: DataFrame, feed: Feed, line: str = "message") -> DataFrame:
    """Parse every line into the feed's fields.

    ``error`` is ``too_few_fields`` (all fields NULL) or, for the transfer
    feed, ``bad_amount`` (only the amount NULL).  ``warning`` is
    ``bad_action_id`` when an integer field does not read, the row kept with
    NULL there; it is NULL whenever ``error`` is set.
    """
    width = len(feed.fields)
    with_fields = lines.withColumn(_FIELDS, line_fields(F.col(line)))
    fields = F.col(_FIELDS)
    short = is_short(fields, width)

    values, bad_errors, bad_warnings = [], [], []
    for i, field in enumerate(feed.fields):
        raw = F.get(fields, i)
        if field.kind == "amount":
            value = strict_decimal(raw)
            bad_errors.append(value.isNull())
        elif field.kind == "int":
            value = strict_int(raw)
            bad_warnings.append(value.isNull())
        else:
            value = raw
        values.append(F.when(~short, value).alias(field.name))

    error = F.when(short, F.lit(TOO_FEW_FIELDS))
    for bad in bad_errors:
        error = error.when(bad, F.lit(BAD_AMOUNT))
    warning = F.lit(None).cast("string")
    if bad_warnings:
        any_bad = bad_warnings[0]
        for bad in bad_warnings[1:]:
            any_bad = any_bad | bad
        warning = F.when(~short & any_bad, F.lit(BAD_ACTION_ID))

    keep = [c for c in with_fields.columns if c != _FIELDS]
    return with_fields.select(
        *keep, *values, error.alias("error"), warning.alias("warning")
    )


def parse_transfers(lines: DataFrame, line: str = "message") -> DataFrame:
    """Transfer lines to ``Parsed``; see :func:`structure_lines`."""
    return structure_lines(lines, TRANSFER_FEED, line).drop("warning")


def parse_account_activity(lines: DataFrame, line: str = "message") -> DataFrame:
    """Account lines to ``Parsed``; see :func:`structure_lines`."""
    return structure_lines(lines, ACCOUNT_FEED, line)


def raw_rows(lines: DataFrame) -> DataFrame:
    """Archive rows: each line unchanged and unvalidated as ``message``."""
    return lines.select("message")


def typed_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Rows without ``error`` in the order and types of the feed's table.

    The rows are emitted by a generator (zero or one per line) rather than
    kept by a filter: a filter on ``error`` would be pushed below the
    parsing projection with the parsing expressions copied into it, so every
    line would be split and its numbers matched twice.
    """
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name)
                     for f in feed.typed_schema.fields])
    kept = F.when(F.col("error").isNull(), F.array(row)).otherwise(
        F.array().cast(T.ArrayType(feed.typed_schema)))
    return parsed.select(F.inline(kept))


def transfer_rows(parsed: DataFrame) -> DataFrame:
    """Clean transfers, in the typed transfer table's column order."""
    return typed_rows(parsed, TRANSFER_FEED)


def account_rows(parsed: DataFrame) -> DataFrame:
    """Account actions of seven or more fields (NULL ``actionid`` allowed),
    in the typed account table's column order."""
    return typed_rows(parsed, ACCOUNT_FEED)
