"""Stable tokens in place of telephone numbers: HMAC-SHA-256 built from JVM expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK = 64  # bytes of a SHA-256 block


class Tokens:
    """Tokens under a secret key.

    The key enters a query as the result of a subquery over a one-row table. Plans
    and logs name its columns and never show their values.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if not key:
            raise ValueError("the key must not be empty")
        key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
        pads = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))],
                                     "inner_pad binary, outer_pad binary")
        self.inner, self.outer = (pads.select(c).scalar() for c in pads.columns)

    def of(self, text: Column) -> Column:
        """64 hexadecimal digits for a text; NULL stays NULL."""
        digest = F.sha2(F.concat(self.inner, F.encode(text, "UTF-8")), 256)
        return F.sha2(F.concat(self.outer, F.unhex(digest)), 256)
