"""Hashed identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_id(c: Column | str, digits: int = 16) -> Column:
    """Pseudonymous key: the first ``digits`` lower-case hex digits of the unsalted
    SHA-256 of the UTF-8 text, exactly as stored. Null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(F.sha2(col, 256), 1, digits)


def surrogate_id(prefix: str, number: Column | str) -> Column:
    """32-digit lower-case hex MD5 of ``prefix`` followed by the number in decimal."""
    col = F.col(number) if isinstance(number, str) else number
    return F.md5(F.concat(F.lit(prefix), col.cast("string")))
