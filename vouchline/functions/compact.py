"""Lossless binary encoding of strings to reduce shuffle size.

Exports hash their IDs and phone numbers, and Spark's shuffle codec cannot compress hex digits. Hex digests
are therefore shuffled as raw bytes. Other strings keep their bytes, with one byte appended if they could be
mistaken for a digest. Two strings are equal if and only if their encodings are, but sort order may differ.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions.text import quoted

_DIGEST_BYTES = 16


def compact(text: Column) -> Column:
    """Encode a string in compact binary form, preserving nulls."""
    size = F.octet_length(text)
    raw = text.cast("binary")
    is_digest = (size == 2 * _DIGEST_BYTES) & text.rlike(r"\A[0-9a-f]*+\z")
    return (
        F.when(size < _DIGEST_BYTES, raw)
        .when(is_digest, F.unhex(text))
        .otherwise(F.concat(raw, F.lit(b"\0")))
    )


def expand(short: Column) -> Column:
    """Decode the output of ``compact`` back to the original string."""
    size = F.octet_length(short)
    raw = F.when(size < _DIGEST_BYTES, short).otherwise(F.substring(short, 1, size - 1))
    return F.when(size == _DIGEST_BYTES, F.lower(F.hex(short))).otherwise(
        raw.cast("string")
    )


def recode_columns(
    df: DataFrame, column_names: Collection[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``compact`` or ``expand`` to the named columns."""
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in column_names}
    )
