"""Byte-to-text conversions for record keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(raw: Column | str) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL.

    Nothing is trimmed or normalised, so keys that differ only in case,
    trailing space or invalid bytes stay different keys.
    """
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_utf8(raw: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates
    or truncated sequences); NULL for NULL input."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def hex_lower(raw: Column | str) -> Column:
    """Bytes as lower-case hexadecimal, NULL for NULL."""
    return F.lower(F.hex(_col(raw)))
