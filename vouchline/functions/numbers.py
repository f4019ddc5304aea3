"""Conditional sum and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(amount: str, where: str = "true") -> Column:
    """Sum the integer expression ``amount`` over rows matching ``where``, defaulting to 0."""
    return F.expr(f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even at four decimal places.

    Returns 0 if ``total`` is zero or either input is null. Uses decimal division so that rounding
    ties are detected exactly.
    """
    unrounded = F.try_divide(
        part.cast("decimal(16, 0)") * 100, total.cast("decimal(16, 0)")
    )
    return F.coalesce(F.bround(unrounded, 4).cast("double"), F.lit(0.0))
