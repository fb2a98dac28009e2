"""Surrogates for values that must not leave the organisation."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes in at a time


def keyed_digest(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text column under a key of up to 64 bytes, in hexadecimal; null stays null."""
    pad = lambda byte: F.lit(bytearray(k ^ byte for k in key.ljust(BLOCK, b"\0")))
    inner = F.unhex(F.sha2(F.concat(pad(0x36), value.cast("binary")), 256))
    return F.sha2(F.concat(pad(0x5C), inner), 256)


def pseudonymise(df: DataFrame, columns: list[str], secret: str) -> DataFrame:
    """df with the values of columns replaced by surrogates.

    A surrogate depends on the secret, the column's name and the value's exact text alone.
    Keys derived from the secret are part of the query plan, so keep plans and event logs
    of the job as safe as the secret.
    """
    key = lambda column: hmac.new(secret.encode(), column.encode(), hashlib.sha256).digest()
    return df.withColumns({c: keyed_digest(F.col(c), key(c)) for c in columns})
