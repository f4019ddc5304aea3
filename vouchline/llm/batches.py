"""Apply Python functions to text columns in size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vouchline.llm.corpus import text_or_empty

SLICE_BYTES = 4 << 20


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package to the workers' ``PYTHONPATH``. Workers on another filesystem need it installed."""
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[2])])
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


def to_valid_utf8(column: str = "text") -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def map_text_batches(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    result_ddl: str,
    batch_fn: Callable[[list[str]], Iterable[Sequence]],
    text: str = "text",
) -> DataFrame:
    """Apply ``batch_fn`` to the ``text`` column, returning ``passthrough_cols`` and the ``result_ddl`` fields.

    ``batch_fn`` receives about ``SLICE_BYTES`` of complete texts per call and must return one tuple per text.
    """
    add_package_to_worker_path(df.sparkSession)
    input_df = df.select(to_valid_utf8(text).alias("_text"), *passthrough_cols)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                result = batch_slice.remove_column(0)
                for field, values in zip(
                    arrow_schema, zip(*batch_fn(batch_slice[0].to_pylist()))
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    return input_df.mapInArrow(
        process_batches, StructType([*input_df.schema[1:], *result_schema])
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``SLICE_BYTES``, measured on the first column."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch[0]).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, batch.num_rows])
    )
