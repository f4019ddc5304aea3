"""Infer the data type of a string column from all of its values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bit flags for the candidate types, ordered from narrowest to widest.
_BIGINT, _DOUBLE, _BOOLEAN, _STRING = 1, 2, 4, 8


def infer_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits all non-null values, or null if there are none."""
    is_bigint = text.rlike(r"\A[+-]?\d+\z") & text.try_cast("bigint").isNotNull()
    type_mask = (
        F.when(is_bigint, _BIGINT | _DOUBLE | _STRING)
        .when(text.rlike(r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"), _DOUBLE | _STRING)
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN | _STRING)
        .when(text.isNotNull(), _STRING)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask.bitwiseAND(_BIGINT) > 0, "bigint")
        .when(common_mask.bitwiseAND(_DOUBLE) > 0, "double")
        .when(common_mask.bitwiseAND(_BOOLEAN) > 0, "boolean")
        .when(common_mask.bitwiseAND(_STRING) > 0, "string")
    )
