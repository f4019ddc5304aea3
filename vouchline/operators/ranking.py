"""Select the first, latest or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (for limits up to 1,000 by default),
    so each task shuffles at most ``limit`` rows of a hot key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in the given order."""
    return top_per_key(df, [key], order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the greatest ``version_col`` for each key.

    Ties are broken by the remaining columns from left to right, descending with nulls last,
    so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (key, version_col)]
    return first_per_key(
        df, key, [F.desc_nulls_last(name) for name in (version_col, *tiebreak_cols)]
    )
