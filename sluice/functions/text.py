"""Byte and text helpers that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid byte run with U+FFFD.

    ``cast(binary as string)`` copies bytes unchecked; ``make_valid_utf8`` then
    repairs them the way Unicode recommends.  A null payload stays null.
    """
    return F.make_valid_utf8(payload.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes; null stays null."""
    return F.encode(text, "UTF-8")


def base64_text(data: Column) -> Column:
    """Standard padded base64 on one line.

    Spark's ``base64`` follows MIME and breaks lines after 76 characters, which
    JSON documents must not contain.
    """
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")
