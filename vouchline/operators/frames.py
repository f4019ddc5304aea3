"""Small DataFrame utilities."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that expensive derived columns are evaluated only once.

    Spark pushes ``where`` below the projection that derives such a column, parsing every value at
    least twice. Exploding into zero or one rows has the same effect but stays above the projection.
    """
    filter_marker = F.explode(F.when(condition, F.expr("array(true)")))
    return df.withColumn("_kept", filter_marker).drop("_kept")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).select(*null_cols).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows that is evaluated without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=str)), ArrayType(_to_struct_type(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
