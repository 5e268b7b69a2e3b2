"""JSON push envelopes and their base64 data.

The building blocks are small column functions.  The operators apply them
in stages (parse once into a column, then classify and extract from that
column), so the JSON of a body is parsed once per row however many values
are taken from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstream.schemas import BAD_BASE64, BAD_JSON, MISSING_DATA

_JSON_SPACE = " \t\r\n"

# Standard base64 alphabet followed by at most two padding characters; the
# length rules are checked separately (see ``strict_base64``).
_BASE64_CHARS = r"\A[A-Za-z0-9+/]*={0,2}\z"


def json_document(body: Column) -> Column:
    """The body parsed as a variant, NULL when it is not one JSON value.

    The parser ignores text behind the first value.  So the body is parsed as
    an array's first element, before a tag that is found again as the second
    only if the body ends where its value does.
    """
    tag = F.xxhash64(body).cast("string")
    tagged = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), tag, F.lit('"]')))
    return F.transform(F.array(tagged), lambda d: F.when(
        F.try_variant_get(d, "$[1]", "string") == tag, F.try_variant_get(d, "$[0]", "variant")))[0]


def envelope_error(body: Column, doc: Column) -> Column:
    """``missing_data`` for a NULL body, ``bad_json`` unless the body is one
    JSON object, ``missing_data`` unless ``message.data`` is a string (key
    names are case-sensitive), else NULL."""
    trimmed = F.btrim(body, F.lit(_JSON_SPACE))
    is_object = doc.isNotNull() & trimmed.startswith("{") & trimmed.endswith("}")
    data_kind = F.schema_of_variant(F.try_variant_get(doc, "$.message.data", "variant"))
    return (
        F.when(body.isNull(), F.lit(MISSING_DATA))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(BAD_JSON))
        .when(F.coalesce(data_kind != "STRING", F.lit(True)), F.lit(MISSING_DATA))
    )


def message_field(doc: Column, name: str) -> Column:
    """``message.<name>`` of a parsed envelope as text."""
    return F.try_variant_get(doc, f"$.message.{name}", "string")


def strict_base64(data: Column) -> Column:
    """True when ``data`` is standard base64 whose padding is absent or
    complete (``YQ`` and ``YQ==`` are valid, ``YQ=`` and ``Y`` are not);
    whitespace, line breaks and URL-safe characters are invalid."""
    n = F.length(data)
    pad = n - F.length(F.rtrim(data, F.lit("=")))
    body = n - pad
    length_ok = F.when(pad == 0, (body % 4) != 1).otherwise(
        ((n % 4) == 0) & ((body % 4) == (4 - pad))
    )
    return data.rlike(_BASE64_CHARS) & length_ok


def base64_utf8(data: Column) -> Column:
    """Decode base64 (already checked strict) into UTF-8 text, invalid
    sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.try_to_binary(data, F.lit("base64")).cast("string"))


def bad_base64_error(data: Column, valid: Column) -> Column:
    """``bad_base64`` for present data that is not strict base64."""
    return F.when(data.isNotNull() & ~valid, F.lit(BAD_BASE64))
