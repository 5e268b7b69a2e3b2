"""Column expressions shared by the operators.

Each function takes and returns a :class:`pyspark.sql.Column` built from
Spark's own functions, so the work stays in the JVM and inside whole-stage
code generation wherever Spark supports it.  None of them needs a shuffle.
"""

from ledgerstream.functions.envelopes import (
    bad_base64_error,
    base64_utf8,
    envelope_error,
    json_document,
    message_field,
    strict_base64,
)
from ledgerstream.functions.numbers import strict_decimal, strict_int
from ledgerstream.functions.text import ascii_upper_trim, line_fields, split_lines
from ledgerstream.functions.times import (
    attribute_event_time,
    field0_instant,
    field0_date,
    slot_start,
    utc_date,
    utc_hour,
)

__all__ = [
    "ascii_upper_trim",
    "attribute_event_time",
    "bad_base64_error",
    "base64_utf8",
    "envelope_error",
    "json_document",
    "message_field",
    "strict_base64",
    "field0_date",
    "field0_instant",
    "line_fields",
    "split_lines",
    "strict_decimal",
    "strict_int",
    "slot_start",
    "utc_date",
    "utc_hour",
]
