"""Helpers for reading exports as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vouchline.schema import RAW_COLUMNS, to_ddl
from vouchline.session import configure_session
from vouchline.sources.exports import require_table_path
from vouchline.sources.storage import join_path, literal_path
from vouchline.sources.stored import KeyedTable

# Process a backlog in micro-batches of about this size, so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 256 * 1024**3


def read_raw_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a stream using the declared raw schema."""
    reader = configure_session(spark).readStream.schema(to_ddl(RAW_COLUMNS[table_name]))
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    parent_dir, _, basename = require_table_path(
        spark, data_dir, table_name
    ).rpartition("/")
    glob_pattern = join_path(literal_path(parent_dir), f"{{{basename}}}")
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(glob_pattern)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first arrives.

    On a stream, ``distinct`` shuffles every duplicate of a row to the one task that holds its state.
    Rows are therefore deduplicated map-side first, which only Arrow can do statelessly.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def start(
    writer: DataStreamWriter, output_dir: str, checkpoint_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If unset, process the available files and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = join_path(output_dir, "_progress", checkpoint_name)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def build_upsert_writer(
    table: KeyedTable, aggregated_df: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts the groups updated by each micro-batch. Replays are idempotent."""
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch_df, _batch_id: table.replace_keys(batch_df))
