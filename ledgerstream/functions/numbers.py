"""Strict text-to-number conversion.

Spark's casts trim surrounding spaces and accept forms that the feeds'
producers reject, so each cast sits behind an anchored ASCII pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstream.schemas import AMOUNT_TYPE

# Decimal literal: optional sign, digits with an optional fraction or a bare
# fraction, optional exponent.  ASCII digits only.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Integer literal: optional sign and ASCII digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_decimal(text: Column) -> Column:
    """Amount as ``decimal(38,9)``, rounded half-up to nine places.

    NULL when the text is not a plain decimal literal or its magnitude does
    not fit below 1e29.  Zero and values too small for nine places are zero
    whatever their exponent, which the decimal cast refuses when it is large.
    """
    vanishing = F.abs(text.try_cast("double")) < 1e-10
    return F.when(text.rlike(DECIMAL_PATTERN), F.coalesce(
        text.try_cast(AMOUNT_TYPE), F.when(vanishing, F.lit(0).cast(AMOUNT_TYPE))))


def strict_int(text: Column) -> Column:
    """Signed 32-bit integer, NULL for anything else (padding, fractions,
    overflow, non-ASCII digits)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
