"""Parquet tables that persist between job runs.

Each write to a ``KeyedTable`` or ``BatchTable`` goes to a new version folder and is committed by
creating a marker file there. A job that fails midway therefore leaves the last committed state
readable, and no version is ever overwritten. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchline.operators.frames import create_empty_df
from vouchline.operators.joins import join
from vouchline.sources.storage import Storage, join_path, literal_path

_VERSION = "table_version"
_PART = "table_part"
_MARKER = "_COMPLETE_"
_ALL_ROWS, _SOME_KEYS = "all-rows", "some-keys"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite a job's previous output and read the new table back."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _TableVersions:
    """The version folders of a table, each labelled by its commit marker."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._storage = Storage(spark)
        self._schema = schema

    @cached_property
    def _no_rows(self) -> DataFrame:
        return create_empty_df(self._spark, self._schema).withColumn(_VERSION, F.lit(0))

    def complete(self) -> dict[int, str]:
        """Map each committed version to its label, oldest first."""
        markers = self._storage.matches(self._path, f"{_VERSION}=*/{_MARKER}*")
        path_parts = (marker.path.rsplit("/", 2)[1:] for marker in markers)
        return dict(
            sorted(
                (_parse_version(folder), name.removeprefix(_MARKER))
                for folder, name in path_parts
            )
        )

    def add(self, df: DataFrame, label: str, split_by: str | None = None) -> int:
        version_folders = self._storage.matches(self._path, f"{_VERSION}=*")
        version = (
            max((_parse_version(folder.name) for folder in version_folders), default=0)
            + 1
        )
        df = df.select(*self._no_rows.columns[:-1])
        if split_by:
            df = df.withColumn(_PART, F.col(split_by)).hint("rebalance", _PART)
        df.write.parquet(self.folder(version), partitionBy=_PART if split_by else None)
        self._storage.touch(join_path(self.folder(version), _MARKER + label))
        return version

    def read(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return self._no_rows
        reader = self._spark.read.schema(self._no_rows.schema).option(
            "basePath", self._path
        )
        return reader.parquet(*map(self.folder, versions))

    def folder(self, version: int) -> str:
        return join_path(self._path, f"{_VERSION}={version}")


def _parse_version(folder_name: str) -> int:
    return int(folder_name.removeprefix(f"{_VERSION}="))


class KeyedTable:
    """A table that supports upserts by non-null key without rewriting the rows of other keys.

    Upserts are merged on read. After ``compact_after`` of them, the table is compacted into a full
    snapshot. Earlier versions are then no longer read and can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._versions = _TableVersions(spark, path, schema)
        self._keys = list(keys)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._versions.complete())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        active_versions = self._current()
        df = self._versions.read(active_versions)
        if len(active_versions) > 1:
            updates_by_key = self._versions.read(active_versions[1:]).groupBy(
                *self._keys
            )
            df = join(
                df, updates_by_key.agg(F.max(_VERSION).alias("_latest")), self._keys
            )
            df = df.filter(f"_latest IS NULL OR _latest = {_VERSION}")
        return df.drop(_VERSION, "_latest")

    def replace_all(self, df: DataFrame) -> None:
        self._versions.add(df, _ALL_ROWS)

    def replace_keys(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the newly stored rows."""
        version = self._versions.add(df, _SOME_KEYS)
        if len(self._current()) > self._compact_after:
            self.replace_all(self.read())
        return self._versions.read([version]).drop(_VERSION)

    def _current(self) -> list[int]:
        labels = self._versions.complete()
        snapshot_version = max(
            (version for version, label in labels.items() if label == _ALL_ROWS),
            default=0,
        )
        return [version for version in labels if version >= snapshot_version]


class BatchTable:
    """An append-only streaming sink that stores each micro-batch exactly once.

    Every ``merge_every`` batches are also compacted into one range, every ``merge_every`` ranges into
    a larger one, and so on. The ranges to read are derived from the batch count, so a read touches only
    a few folders without listing the rest. ``split_by`` partitions the data by an integer column so
    that each partition can be read separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
        merge_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._storage = Storage(spark)
        self._schema = schema
        self._split_by = split_by
        self._merge_every = merge_every

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read committed batches, optionally limited to IDs below ``before`` and the partitions in ``parts``."""
        if before is None:
            batch_folders = self._storage.matches(self._path, "batches_*")
            before = max(
                (int(entry.name.rpartition("_")[2]) + 1 for entry in batch_folders),
                default=0,
            )
        range_size = 1
        while range_size < before:
            range_size *= self._merge_every
        folders = list(self._folders(range(range_size), before))
        if parts is not None:
            partitions = (
                entry
                for folder in folders
                for entry in self._storage.matches(folder, f"{_PART}=*")
            )
            folders = [
                entry.path
                for entry in partitions
                if int(entry.name.partition("=")[2]) in parts
            ]
        return self._rows_in(folders)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt committed it, and return the stored rows."""
        end = batch_id + 1
        batch_range = range(batch_id, end)
        if not self._store_once(batch_range, df):
            # A stateful stream commits its state only when all rows of the batch are consumed.
            df.write.format("noop").mode("append").save()
        range_size = self._merge_every
        while end % range_size == 0:
            compaction_range = range(end - range_size, end)
            self._store_once(
                compaction_range,
                self._rows_in(list(self._folders(compaction_range, end))),
            )
            range_size *= self._merge_every
        return self._rows_in(list(self._folders(batch_range, end)))

    def _store_once(self, batch_range: range, df: DataFrame) -> bool:
        attempts = self._attempts(batch_range)
        if is_new := not attempts.complete():
            attempts.add(df, _ALL_ROWS, self._split_by)
        return is_new

    def _folders(self, batch_range: range, before: int) -> Iterator[str]:
        """Yield the fewest committed folders that cover the IDs in ``batch_range`` below ``before``."""
        if batch_range.stop <= before and (
            committed_versions := self._attempts(batch_range).complete()
        ):
            yield self._attempts(batch_range).folder(min(committed_versions))
        elif step := len(batch_range) // self._merge_every:
            for start in range(batch_range.start, min(batch_range.stop, before), step):
                yield from self._folders(range(start, start + step), before)

    def _attempts(self, batch_range: range) -> _TableVersions:
        return _TableVersions(
            self._spark,
            join_path(self._path, f"batches_{batch_range[0]}_{batch_range[-1]}"),
            self._schema,
        )

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(literal_path, folders), recursiveFileLookup=True
        )
