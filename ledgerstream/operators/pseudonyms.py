"""Stable tokens in place of customer data.

A token is the HMAC-SHA-256 of the kind of text and the text under a secret key: equal
texts of a kind get equal tokens, and without the key a token can be neither
computed nor turned back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_tokens(rows: DataFrame, key: bytes, tokens: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with a column per entry ``name: (kind, column)`` of ``tokens``.

    A null text has a null token.  The key reaches the tasks as a row of
    data, so it shows in no query plan or event log.
    """
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (bytes(b ^ pad for b in block) for pad in (0x36, 0x5C))
    keys = rows.sparkSession.createDataFrame([(bytearray(inner), bytearray(outer))], "_inner binary, _outer binary")

    def token(kind: str, column: str) -> Column:
        text = F.concat(F.lit(f"{kind}:"), F.col(column)).cast("binary")
        return F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", text), 256))), 256)

    return rows.crossJoin(F.broadcast(keys)).withColumns(
        {name: token(*of) for name, of in tokens.items()}).drop("_inner", "_outer")
