"""Event times and the 20-digit field-0 text.

All results are absolute instants computed in UTC, whatever the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds: 1 to 15 ASCII digits.
EPOCH_MILLIS_PATTERN = r"\A[0-9]{1,15}\z"

# RFC 3339 date-time: date, 'T', time, optional fraction, 'Z' or an offset.
RFC3339_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)

# Field 0 of both feeds: yyyyMMddHHmmss followed by six microsecond digits.
FIELD0_PATTERN = r"\A[0-9]{20}\z"

_MICROS_PER_DAY = 86_400_000_000


def _offset_minutes(value: Column) -> Column:
    """Minutes by which the local time at the end of ``value`` is ahead of UTC."""
    hours = F.substring(value, -5, 2).try_cast("int")
    minutes = hours * 60 + F.substring(value, -2, 2).try_cast("int")
    return F.when(value.endswith("Z"), 0).when(F.substring(value, -6, 1) == "-", -minutes).otherwise(minutes)


def attribute_event_time(value: Column) -> Column:
    """Event time from a message's ``timestamp`` attribute, to the
    millisecond: epoch milliseconds or an RFC 3339 date-time, else NULL."""
    # Spark's own parser knows offsets up to 18 hours only.
    local = F.try_to_timestamp(F.concat(F.regexp_replace(value, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", ""), F.lit("Z")))
    return (
        F.when(value.rlike(EPOCH_MILLIS_PATTERN),
               F.timestamp_millis(value.cast("bigint")))
        .when(value.rlike(RFC3339_PATTERN),
              F.timestamp_millis(F.unix_millis(local) - _offset_minutes(value) * 60_000))
    )


def field0_instant(text: Column) -> Column:
    """Read ``yyyyMMddHHmmssSSSSSS`` as a UTC instant with microseconds.

    NULL unless the text is exactly 20 ASCII digits forming a valid calendar
    date and time.
    """
    stamped = F.concat(
        F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 6), F.lit("+0000")
    )
    return F.when(
        text.rlike(FIELD0_PATTERN),
        F.try_to_timestamp(stamped, F.lit("yyyyMMddHHmmss.SSSSSSZ")),
    )


def field0_date(text: Column) -> Column:
    """The calendar date written in the first eight characters
    (``yyyyMMdd``), NULL when they are not a valid date."""
    head = F.substring(text, 1, 8)
    return F.when(
        head.rlike(r"\A[0-9]{8}\z"), F.try_to_date(head, "yyyyMMdd")
    )


def slot_start(micros: Column, width_micros: int) -> Column:
    """Start, in epoch microseconds, of the ``width``-long slot holding an
    instant given in epoch microseconds; exact integer arithmetic."""
    return micros - F.pmod(micros, F.lit(int(width_micros)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant, independent of the session zone
    (``date_trunc`` truncates in the session zone)."""
    return F.timestamp_micros(slot_start(F.unix_micros(ts), 3_600_000_000))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    day_start = slot_start(F.unix_micros(ts), _MICROS_PER_DAY)
    return F.date_from_unix_date((day_start / F.lit(_MICROS_PER_DAY)).cast("int"))
