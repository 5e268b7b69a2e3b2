"""Splitting payloads into lines and lines into fields.

Payloads and lines follow Java's one-argument ``String.split`` semantics,
which drop trailing empty pieces but keep inner ones.  Spark's ``split``
keeps them all, so trailing separators are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A payload of nothing but line feeds has no lines at all.
_ONLY_LINE_FEEDS = r"\A\n+\z"


def split_lines(payload: Column) -> Column:
    """Lines of a payload as ``array<string>``.

    ``a\\nb`` -> [a, b]; ``a\\n\\n`` -> [a]; ``a\\n\\nb`` -> [a, '', b];
    ``\\na`` -> ['', a]; '' -> ['']; ``\\n`` -> []; a carriage return stays on
    its line.  A NULL payload gives NULL, which explodes to no lines.
    """
    return F.when(
        payload.rlike(_ONLY_LINE_FEEDS), F.array().cast("array<string>")
    ).otherwise(F.split(F.rtrim(payload, F.lit("\n")), "\n"))


def line_fields(line: Column) -> Column:
    """Comma-separated fields of a line, without quoting, escaping or trimming.

    Trailing empty fields are dropped, so ``a,b,,`` has two fields and an
    empty last field makes a seven-field line too short.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",")


def ascii_upper_trim(text: Column) -> Column:
    """Normalise a code such as an action name: strip ASCII spaces at both
    ends and upper-case ASCII letters only (other letters are left alone)."""
    return F.translate(
        F.btrim(text, F.lit(" ")),
        "abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    )
