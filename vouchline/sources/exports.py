"""Read the seven exported tables, raw or at any stage of cleaning."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.cleaning import (
    convert_types,
    normalize_column_names,
    filter_valid_rows,
)
from vouchline.operators.frames import create_empty_df
from vouchline.operators.skew import estimated_bytes
from vouchline.schema import RAW_COLUMNS, TABLE_NAMES, to_ddl
from vouchline.session import (
    run_concurrently,
    scale_shuffle_partitions,
    configure_session,
)
from vouchline.sources.storage import Storage, join_path, literal_path

log = logging.getLogger(__name__)


class Tables:
    """A collection of named tables, raw or cleaned. A declared table that is missing is treated as empty."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        self.spark = configure_session(spark)
        self._frames = {
            name: normalize_column_names(df) for name, df in dataframes.items()
        }
        self._usable: dict[str, DataFrame] = {}

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the tables that are present."""
        return tuple(self._frames)

    def raw(self, name: str) -> DataFrame:
        """Return the raw table with normalized column names."""
        if name in self._frames:
            return self._frames[name]
        return create_empty_df(self.spark, to_ddl(RAW_COLUMNS[name]))

    def typed(self, name: str) -> DataFrame:
        """Return all rows with strings parsed into typed values."""
        return convert_types(self.raw(name))

    def usable(self, name: str) -> DataFrame:
        """Return the typed rows that pass the table's null rule, including duplicates."""
        if name not in self._usable:
            self._usable[name] = filter_valid_rows(self.raw(name), name)
        return self._usable[name]

    def cleaned(self, name: str) -> DataFrame:
        """Return the valid rows, deduplicated."""
        return self.usable(name).distinct()

    def all_cleaned(self) -> dict[str, DataFrame]:
        """Return the cleaned version of every table that is present, keyed by name."""
        return {name: self.cleaned(name) for name in self.names}

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Tables:
        """Return a new collection with the given tables replaced or added."""
        return Tables(self.spark, {**self._frames, **overrides})


class CleanedTables(Tables):
    """Tables that are already cleaned, so parsing and the deduplication shuffle are skipped."""

    def usable(self, name: str) -> DataFrame:
        return self.raw(name) if name in self.names else super().usable(name)

    def cleaned(self, name: str) -> DataFrame:
        return self.usable(name)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet export, which is a single file or a folder of part files."""
    return join_path(data_dir, f"{name}.parquet")


def require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return ``table_path``, raising ``FileNotFoundError`` if it does not exist."""
    path = table_path(data_dir, name)
    if not Storage(spark).exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without cleaning it."""
    df = configure_session(spark).read.parquet(
        literal_path(require_table_path(spark, data_dir, name))
    )
    scale_shuffle_partitions(spark, estimated_bytes(df))
    return df


def read_usable(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the typed, valid rows of a Parquet table, including duplicates."""
    return filter_valid_rows(read_table(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Read the named Parquet exports (all seven by default), raising ``FileNotFoundError`` if none exist."""
    storage = Storage(spark)
    paths = {name: table_path(data_dir, name) for name in names or TABLE_NAMES}
    existing_names = [name for name, path in paths.items() if storage.exists(path)]
    if not existing_names:
        raise FileNotFoundError(
            f"{data_dir} holds none of the tables {', '.join(paths)}"
        )
    for name in sorted(paths.keys() - existing_names):
        log.warning("%s has no table %s; it counts as empty", data_dir, name)
    dataframes = run_concurrently(
        spark,
        lambda name: spark.read.parquet(literal_path(paths[name])),
        existing_names,
    )
    scale_shuffle_partitions(
        configure_session(spark), max(map(estimated_bytes, dataframes))
    )
    return Tables(spark, dict(zip(existing_names, dataframes)))
