"""Table cleaning steps: column name normalization, type coercion, deduplication and null filtering."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from vouchline.functions.coercion import coerce
from vouchline.functions.text import quoted, normalize_column_name
from vouchline.operators.frames import filter_without_pushdown
from vouchline.schema import COLUMN_KINDS, ColumnKind, NullRule, get_null_rule


def normalize_headers(headers: Sequence[str]) -> list[str]:
    """Return the normalized column name for each header. Raises ``ValueError`` if any names collide."""
    names = [normalize_column_name(header) for header in headers]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name."""
    names = normalize_headers(df.columns)
    return df if names == df.columns else df.toDF(*names)


def normalize_timestamps(df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert raw UTC timestamp strings to ISO 8601 if they match one of the given Spark datetime patterns."""

    def to_iso_string(name: str) -> Column:
        parsed = (
            F.to_timestamp_ntz(name, F.lit(pattern)).cast("string")
            for pattern in formats
        )
        matches = (
            F.try_to_timestamp(name, F.lit(pattern)).isNotNull() for pattern in formats
        )
        return F.coalesce(*map(F.when, matches, parsed), name)

    time_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and COLUMN_KINDS.get(name) is ColumnKind.TIME
    ]
    return (
        df.withColumns({name: to_iso_string(name) for name in time_cols})
        if formats
        else df
    )


def convert_types(df: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Coerce all columns, or those listed in ``only``, to the ``ColumnKind`` for their name."""
    return df.select(
        *(
            (
                _coerce_column(field.name, field.dataType)
                if only is None or field.name in only
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def passes_null_rule(rule: NullRule) -> Column:
    """Return a predicate that checks whether a typed row has the non-null values the rule requires."""
    not_null_checks = [f"{quoted(name)} IS NOT NULL" for name in rule.columns]
    return F.expr(
        (" AND " if rule.needs_all else " OR ").join(not_null_checks) or "true"
    )


def filter_valid_rows(df: DataFrame, name: str) -> DataFrame:
    """Return the typed rows that pass the named table's null rule, without deduplicating.

    This needs no shuffle and allows column pruning, so jobs whose result is unaffected by
    duplicate rows use it instead of ``clean_table``.
    """
    typed_df = convert_types(normalize_column_names(df))
    return filter_without_pushdown(
        typed_df, passes_null_rule(get_null_rule(name, typed_df.columns))
    )


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """Return the deduplicated valid rows of a batch or streaming DataFrame. Idempotent."""
    return filter_valid_rows(df, name).distinct()


def clean_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply ``clean_table`` to each named table, whether or not it is declared in the schema."""
    return {name: clean_table(df, name) for name, df in tables.items()}


@lru_cache(maxsize=1024)
def _coerce_column(name: str, data_type: DataType) -> Column:
    return coerce(
        F.col(quoted(name)), data_type, COLUMN_KINDS.get(name, ColumnKind.TEXT)
    ).alias(name)
