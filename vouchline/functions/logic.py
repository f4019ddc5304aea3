"""Null-safe boolean logic, in which a comparison with null evaluates to false rather than null."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return whether the condition is true. The result is never null, so it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. The conditions must be non-null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )
