"""Exact column statistics from a single table scan.

Each row is unpivoted into one cell per column, and equal cells are pre-aggregated before the shuffle.
The resulting frequency table holds everything a profile needs and reduces a hot value to a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from vouchline.functions.compact import compact, expand, recode_columns
from vouchline.functions.formatting import NULL_PLACEHOLDER, format_value
from vouchline.functions.numbers import percentage
from vouchline.functions.text import quoted, string_array_literal
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.ranking import top_per_key


class UnpivotedTable:
    """A table in long format: one row per cell, with ``column_no`` and one value column (slot) per data type.

    Values keep their native type, which keeps shuffles small; only reported values are formatted as strings.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._types = list(dict.fromkeys(field.dataType for field in table.schema))
        self.slots = [f"slot_{index}" for index in range(len(self._types))]

    def frequencies(self, **group_cols: Column) -> DataFrame:
        """Count the occurrences of each value, including null, by column and ``group_cols``."""
        is_non_null = F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in self.slots))
        return self._counted(self._table, **group_cols).withColumn(
            "filled", is_non_null
        )

    def frequencies_by_column(self) -> DataFrame:
        """Count value frequencies per column, compactly encoding strings for the aggregation and shuffle."""
        string_cols = [
            field.name for field in self._table.schema if field.dataType == StringType()
        ]
        string_slots = [
            slot
            for slot, data_type in zip(self.slots, self._types)
            if data_type == StringType()
        ]
        return recode_columns(
            self._counted(recode_columns(self._table, string_cols, compact)),
            string_slots,
            expand,
        )

    def column_name(self) -> Column:
        return string_array_literal(self._table.columns)[F.col("column_no")].alias(
            "column_name"
        )

    def data_type(self) -> Column:
        return string_array_literal(dtype for _, dtype in self._table.dtypes)[
            F.col("column_no")
        ].alias("data_type")

    def text(self) -> Column:
        """Format the cell value as a string."""
        return F.coalesce(
            *(format_value(value, data_type) for value, data_type in self._values())
        )

    def number(self) -> Column:
        """Cast a numeric or boolean cell value to double; other types yield null."""
        return self._cast((NumericType, BooleanType), "double")

    def digits(self) -> Column:
        """Cast a numeric cell value to string; other types yield null."""
        return self._cast((NumericType,), "string")

    def _counted(self, df: DataFrame, /, **group_cols: Column) -> DataFrame:
        cells_sql = ", ".join(
            self._cell(*indexed_field)
            for indexed_field in enumerate(self._table.schema)
        )
        return (
            df.select(
                *alias_columns(**group_cols), F.expr(f"inline(array({cells_sql}))")
            )
            .groupBy(*group_cols, "column_no", *self.slots)
            .agg(F.count("*").alias("frequency"))
        )

    def _cast(self, from_types: tuple[type[DataType], ...], to_type: str) -> Column:
        cast_cols = [
            value.cast(to_type)
            for value, data_type in self._values()
            if isinstance(data_type, from_types)
        ]
        return F.coalesce(*cast_cols, F.lit(None).cast(to_type))

    def _values(self) -> list[tuple[Column, DataType]]:
        return [
            (F.col(slot), data_type) for slot, data_type in zip(self.slots, self._types)
        ]

    def _cell(self, column_no: int, field: StructField) -> str:
        value_expr = quoted(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value_expr = f"nanvl({value_expr}, NULL)"
        slot_exprs = (
            f"{value_expr if data_type == field.dataType else 'NULL'} AS {slot}"
            for slot, data_type in zip(self.slots, self._types)
        )
        return f"struct({column_no} AS column_no, {', '.join(slot_exprs)})"


def profile_table(
    table: DataFrame,
    table_name: str = "unknown",
    *,
    ties_as_text: bool = False,
    by_column: bool = False,
) -> DataFrame:
    """Return one row per column with its null count, distinct count, most frequent value and numeric range.

    NaN counts as null. Ties for the top value are broken by the smallest value, compared as strings if
    ``ties_as_text`` is set. An empty table has an empty profile. ``by_column`` gives the same profile with
    smaller shuffles, and suits a table that is read directly from columnar files.
    """
    cells = UnpivotedTable(table)
    frequencies = cells.frequencies_by_column() if by_column else cells.frequencies()
    value_cols = cells.slots
    if ties_as_text:
        # Only numbers sort differently as strings, so avoid formatting millions of timestamps.
        frequencies = frequencies.withColumn("digits", cells.digits())
        value_cols = ["digits", *value_cols]
    column_stats = summarize_frequencies(
        frequencies, ["column_no"], value_cols, text=cells.text(), number=cells.number()
    )
    metadata_cols = [
        F.lit(table_name).alias("table_name"),
        cells.column_name(),
        cells.data_type(),
    ]
    return column_stats.select(*metadata_cols, "*").drop("column_no")


def summarize_frequencies(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *,
    text: Column,
    number: Column,
) -> DataFrame:
    """Profile each column identified by ``keys`` from the ``frequency`` of each distinct value in ``value_cols``.

    ``text`` and ``number`` are the string and numeric expressions for a value. The top value is reported
    in both forms, and is null if the column is all null or every row has a distinct non-null value.
    """
    is_non_null = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in value_cols))
    top_sort_key = F.struct(*alias_columns(rarity="-frequency"), *value_cols)
    # Each column has at most one null row. Including collect_list lets Spark find the top value without sorting.
    null_counts = F.collect_list(F.when(~is_non_null, F.col("frequency")))
    column_stats = frequencies.groupBy(*keys).agg(
        *alias_columns(
            row_count="sum(frequency)",
            null_count=F.coalesce(F.get(null_counts, 0), F.lit(0)),
            distinct_count=F.count_if(is_non_null),
            top=F.min(F.when(is_non_null, top_sort_key)),
            min_value=F.min(number),
            max_value=F.max(number),
        )
    )
    with_top = column_stats.withColumn(
        "top", F.expr("if(distinct_count < row_count, top, NULL)")
    )
    return with_top.select("*", "top.*").select(
        *keys,
        *alias_columns(
            row_count="row_count",
            null_count="null_count",
            null_pct=percentage(F.col("null_count"), F.col("row_count")),
            distinct_count="distinct_count",
            distinct_pct=percentage(F.col("distinct_count"), F.col("row_count")),
            top_value=text,
            top_number=number,
            top_value_freq="-rarity",
            min_value="min_value",
            max_value="max_value",
        ),
    )


def most_frequent_values(table: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent non-null values per column, breaking ties in ascending string order."""
    cells = UnpivotedTable(table)
    frequencies = (
        cells.frequencies().filter("filled").withColumn("value_text", cells.text())
    )
    order_by = [F.desc("frequency"), "value_text"]
    ranked = top_per_key(frequencies, ["column_no"], order_by, limit, "value_rank")
    return ranked.select(cells.column_name(), "value_rank", "value_text", "frequency")


def preview(table: DataFrame, limit: int) -> DataFrame:
    """Unpivot the first ``limit`` rows, sorted by all columns, into strings, and add the remaining row count."""
    order_by = [F.asc_nulls_last(quoted(name)) for name in table.columns]
    formatted_cols = [
        format_value(F.col(quoted(field.name)), field.dataType)
        for field in table.schema
    ]
    cells = F.map_from_arrays(
        string_array_literal(table.columns), F.array(*formatted_cols)
    )
    remaining_count = table.agg(F.greatest(F.count("*") - limit, F.lit(0))).scalar()
    # Each task emits only its local top rows, so the unpartitioned window sees at most ``limit`` rows.
    head = table.orderBy(*order_by).limit(limit)
    return (
        head.select(
            *alias_columns(
                row_no=F.row_number().over(Window.orderBy(*order_by)), cells=cells
            )
        )
        .select(
            "row_no",
            F.explode("cells").alias("column_name", "cell_text"),
            remaining_count.alias("more_rows"),
        )
        .fillna(NULL_PLACEHOLDER, ["cell_text"])
    )
