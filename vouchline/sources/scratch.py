"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table there truncates its lineage, survives executor loss, and gives the optimizer
accurate size statistics. Tables written within a ``scratch_scope`` are deleted when it exits.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchline.session import is_local
from vouchline.sources.storage import Storage, join_path

log = logging.getLogger(__name__)


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path beneath ``spark.checkpoint.dir``."""
    return join_path(_shared_root(spark), f"vouchline-{label}-{uuid.uuid4().hex}")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new unique path."""
    folder = str(output_dir) if output_dir else new_folder(spark, label)
    log.info("%s writes to %s", label, folder)
    return folder


class ScratchScope:
    """Tracks the scratch folders created within a scope and the Parquet codec used to write them."""

    def __init__(self, parent: ScratchScope | None, codec: str | None = None):
        self.outer = parent
        self.codec = codec
        self.folders: list[tuple[SparkSession, str]] = []
        self.held: list[DataFrame] = []

    def hold(self, frame: DataFrame) -> DataFrame:
        """Lazily persist a DataFrame to executor disk until this scope exits. Lost partitions are recomputed."""
        self.held.append(frame)
        return frame.persist(StorageLevel.DISK_ONLY)

    def keep(
        self, frame: DataFrame, replaces: ScratchTable | None = None
    ) -> ScratchTable:
        """Materialize a DataFrame in the parent scope so that it outlives this one."""
        with _current(self.outer):
            return ScratchTable(frame, replaces=replaces, codec=self.codec)


_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope(codec: str | None = None) -> Iterator[ScratchScope]:
    """Delete the scratch tables created in the block on exit. They must not be read afterwards."""
    scope = ScratchScope(_scope.get(), codec)
    try:
        with _current(scope):
            yield scope
    finally:
        for frame in scope.held:
            frame.unpersist()
        for spark, folder in scope.folders:
            _remove_scratch_folder(spark, folder)


class ScratchTable:
    """A DataFrame written to a new scratch folder and read back.

    ``count`` is the number of rows matching ``counted``, or the total row count by default. It is
    collected during the write so that loops can check for termination without a second pass. The table
    passed as ``replaces`` is deleted once the write completes and must not be read afterwards.
    """

    def __init__(
        self,
        frame: DataFrame,
        counted: Column | None = None,
        replaces: ScratchTable | None = None,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ):
        if codec is None and (scope := _scope.get()):
            codec = scope.codec
        self._spark = frame.sparkSession
        self._path = _new_scratch_folder(self._spark)
        observation = Observation()
        count_expr = F.count("*") if counted is None else F.count_if(counted)
        writer = frame.observe(
            observation, count_expr.alias("count")
        ).write.partitionBy(*partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(self._path, compression=codec)
        self.rows: DataFrame = self._spark.read.schema(frame.schema).parquet(self._path)
        self.count: int = observation.get["count"]
        if replaces is not None:
            _remove_scratch_folder(replaces._spark, replaces._path)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch table so that plans can reuse it, or its partitions, without recomputing."""
    return ScratchTable(frame, partition_by=partition_by).rows


def materialize_result(
    build_df: Callable[[], DataFrame], codec: str | None = None
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    with scratch_scope(codec) as scope:
        return scope.keep(build_df()).rows


@contextmanager
def _current(scope: ScratchScope | None) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)


def _new_scratch_folder(spark: SparkSession) -> str:
    folder = new_folder(spark, "scratch")
    if scope := _scope.get():
        scope.folders.append((spark, folder))
    return folder


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only pass paths generated by ``_new_scratch_folder`` in this process."""
    fs, hadoop_path = Storage(spark).locate(folder)
    fs.delete(hadoop_path, True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vouchline-"))
    return sc.getCheckpointDir()
