"""Split CSV files of any size into records, in parallel and without a full shuffle of their text.

Usually each line is one record. When fields contain line breaks, a task that starts mid-file cannot
tell whether it is inside a quoted field. Each file split is then evaluated for both initial quote
states, and chaining those transitions in file order resolves the actual state of every split. Each
task merges its own continuation lines, so only records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vouchline.functions.csv_text import count_fields, has_unclosed_quote, split_fields
from vouchline.operators.frames import alias_columns
from vouchline.operators.skew import estimated_bytes
from vouchline.session import scale_shuffle_partitions
from vouchline.sources.scratch import ScratchTable, materialize
from vouchline.sources.storage import literal_path

_SPLIT_KEYS = ["file", "split"]
_UNCOMPRESSED_FILE_SIZE = r"if(_metadata.file_name RLIKE '[.](bz2|deflate|gz|lz4|snappy|zst)$', NULL, _metadata.file_size)"
_BYTE_ORDER_MARK_BYTES = 3


@dataclass(frozen=True)
class Lines:
    """The lines of the input files, with per-split statistics collected in a single pass."""

    rows: DataFrame
    splits: DataFrame

    are_records: bool
    """Whether every line is a complete record. The ``record_stats`` in ``splits`` are valid only if true."""


def read_records(
    spark: SparkSession, path: str, *, lines: Lines | None = None, **options: str
) -> DataFrame:
    """Read the text of every ``record`` in a file or folder, including headers.

    ``split`` and ``place`` define the order within a ``file``. Empty lines become null records, so a
    file with only empty lines still yields a row. A file with invalid UTF-8 has at least one row where
    ``is_utf8`` is false. ``options`` are passed to the reader. The result rescans the files and fails
    if their split boundaries change, so create and use it within ``steady_splits``. Pass ``lines`` to
    reuse an existing ``read_lines`` result for the path.
    """
    lines = lines or read_lines(spark, path, **options)
    return (
        _build_single_line_records if lines.are_records else _build_multiline_records
    )(lines.rows, lines.splits)


def read_lines(spark: SparkSession, path: str, **options: str) -> Lines:
    """Scan a file or folder once and collect line and record statistics for each split."""
    text_df = spark.read.options(**options).text(
        literal_path(path), lineSep="\n", recursiveFileLookup=True
    )
    scale_shuffle_partitions(spark, estimated_bytes(text_df))
    line = F.col("line")
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        f"{_UNCOMPRESSED_FILE_SIZE} AS file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "concat(value, '\\n') AS line",
    ).withColumns(
        {
            # Whether the line ends inside a quoted field, for each initial quote state.
            "from_outside": line.contains('"') & has_unclosed_quote(line),
            "from_inside": ~line.contains('"')
            | has_unclosed_quote(F.concat(F.lit('"'), line)),
            "record": F.expr(
                r"nullif(substring_index(substring_index(line, '\r\n', 1), '\n', 1), '')"
            ),
            "is_utf8": F.is_valid_utf8(line),
        }
    )
    splits = ScratchTable(
        _measure_splits(lines),
        counted=F.expr("breaks_a_field OR (has_cr AND is_unended)"),
    )
    return Lines(lines, splits.rows, are_records=not splits.count)


def record_stats(fields: Column) -> list[Column]:
    """Return aggregates over a split's records and their ``width``, including the first record's ``fields``."""
    record_position = F.expr("if(width IS NULL, NULL, place)")
    return alias_columns(
        all_utf8="bool_and(is_utf8)",
        records="count(width)",
        first_record=F.min(record_position),
        first_fields=F.min_by(fields, record_position),
        # Including collect_set makes Spark use hash aggregation for these fields instead of sorting the split.
        widest="array_max(collect_set(width))",
    )


def _measure_splits(lines: DataFrame) -> DataFrame:
    """Aggregate statistics per split. A line is "certain" if its final quote state is independent of the initial one."""
    certain_position = "if(from_outside = from_inside, place, NULL)"
    record = F.col("record")
    lines_with_width = lines.withColumn("width", count_fields(record))
    splits = lines_with_width.groupBy(*_SPLIT_KEYS, "file_size").agg(
        *record_stats(split_fields(record)),
        *alias_columns(
            first_place="min(place)",
            last_place="max(place)",
            line_bytes="sum(octet_length(line))",
            has_cr=F.bool_or(F.col("line").endswith("\r\n")),
            breaks_a_field="bool_or(from_outside)",
            last_certain=f"max({certain_position})",
            certainly_inside=f"max_by(from_outside, {certain_position})",
        ),
    )
    is_last = F.lead("split").over(_file_order_window()).isNull()
    is_unterminated = is_last & _lacks_last_line_end(
        F.sum("line_bytes").over(_file_order_window())
    )
    return splits.withColumns({"is_last": is_last, "is_unended": is_unterminated})


def _lacks_last_line_end(line_bytes: Column) -> Column:
    """Detect a missing final newline from the file size, given that every line gained an LF and any BOM was dropped."""
    return (line_bytes - F.col("file_size")).isin(1, 1 - _BYTE_ORDER_MARK_BYTES)


def _with_split_metadata(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Join each line to its split's metadata, failing if the line is outside the split's recorded range."""
    split_changed_error = F.raise_error(
        F.concat("file", F.lit(" changed, or was split otherwise, while it was read"))
    )
    position = F.when(
        F.expr("place BETWEEN first_place AND last_place"), F.col("place")
    ).otherwise(split_changed_error)
    return lines.join(
        F.broadcast(splits.drop("file_size")), _SPLIT_KEYS, "left"
    ).withColumn("place", position)


def _build_single_line_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    return _with_split_metadata(lines, splits).select(
        *_SPLIT_KEYS, "place", "record", "is_utf8"
    )


def _build_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Assemble records within each split, then merge the fragments of the few that cross split boundaries."""
    resolved_splits = ScratchTable(
        _resolve_quote_states(_with_quote_transitions(lines, splits)),
        counted=F.col("starts_inside"),
    )

    def build_continuation_sql(transition_column: str) -> str:
        """Use the resolved quote state for a split's first line, and always end a fragment on its last line."""
        first_line_state = "if(starts_inside, from_inside, from_outside)"
        return f"place < last_place AND if(place = first_place, {first_line_state}, {transition_column})"

    flagged_lines = _with_split_metadata(lines, resolved_splits.rows).select(
        "first_place",
        "place",
        *alias_columns(
            from_outside=build_continuation_sql("from_outside"),
            from_inside=build_continuation_sql("from_inside"),
            text="binary(line)",
        ),
    )
    fragments = _merge_continuation_lines(flagged_lines).join(
        F.broadcast(resolved_splits.rows), "first_place"
    )
    fragments = fragments.withColumn(
        "is_unended", F.expr("is_unended AND end_place = last_place")
    )
    if not resolved_splits.count:
        return _strip_line_ending(fragments)

    is_continuation = F.expr("starts_inside AND place = first_place")
    spans_splits = is_continuation | F.expr(
        "ends_inside AND end_place = last_place AND NOT is_last"
    )
    sorted_parts_sql = "sort_array(collect_list((split, place, string(text) AS text)))"
    spanning_records = (
        fragments.filter(spans_splits)
        .withColumn(
            "record_no", F.count_if(~is_continuation).over(_file_order_window("place"))
        )
        .groupBy("file", "record_no")
        .agg(*alias_columns(parts=sorted_parts_sql, is_unended="bool_or(is_unended)"))
        .withColumns(
            {
                "start": F.expr("parts[0]"),
                "text": F.array_join("parts.text", "").cast("binary"),
            }
        )
        .select("file", "start.split", "start.place", "text", "is_unended")
    )
    return _strip_line_ending(fragments.filter(~spans_splits)).unionByName(
        materialize(_strip_line_ending(spanning_records))
    )


def _strip_line_ending(records: DataFrame) -> DataFrame:
    line_ending_length = (
        r"if(endswith(text, binary('\r\n')) AND is_unended IS NOT TRUE, 2, 1)"
    )
    record = (
        f"nullif(string(substring(text, 1, length(text) - {line_ending_length})), '')"
    )
    return records.select(
        *_SPLIT_KEYS,
        "place",
        *alias_columns(record=record, is_utf8="is_valid_utf8(string(text))"),
    )


def _merge_continuation_lines(lines: DataFrame) -> DataFrame:
    """Merge each line that ends inside quotes with the next, per partition. Rows span ``place`` to ``end_place``."""

    def merge_lines(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        pending_batches = []
        for batch in batches:
            from_outside, from_inside = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("from_outside", "from_inside")
            )
            # Same logic as ``_resolve_quote_states``, applied per line.
            toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
            last_certain = np.maximum.accumulate(
                np.where(from_outside == from_inside, np.arange(len(batch)), -1)
            )
            base_state = np.where(
                last_certain < 0,
                bool(pending_batches),
                (from_outside != toggle_parity)[last_certain],
            )
            end_indices = np.flatnonzero(base_state == toggle_parity) + sum(
                map(len, pending_batches)
            )
            if len(batch):
                pending_batches.append(batch)
            if len(end_indices):
                (rows,) = (
                    pa.Table.from_batches(pending_batches).combine_chunks().to_batches()
                )
                offsets = np.append(0, end_indices + 1)
                line_groups = pa.LargeListArray.from_arrays(offsets, rows["text"])
                text = pc.binary_join(line_groups, pa.scalar(b"", rows["text"].type))
                positions = [
                    rows["first_place"].take(end_indices),
                    rows["place"].take(offsets[:-1]),
                    rows["place"].take(end_indices),
                ]
                yield pa.record_batch(
                    [*positions, text],
                    names=["first_place", "place", "end_place", "text"],
                )
                pending_batches = (
                    [rows.slice(offsets[-1])] if offsets[-1] < len(rows) else []
                )

    return lines.mapInArrow(
        merge_lines, "first_place bigint, place bigint, end_place bigint, text binary"
    )


def _with_quote_transitions(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Flag whether each non-final split ends inside a quoted field, for each initial quote state."""
    toggle_condition = (
        "NOT is_last AND place > coalesce(last_certain, -1) AND from_outside"
    )
    toggle_counts = (
        _with_split_metadata(lines, splits)
        .filter(toggle_condition)
        .groupBy(*_SPLIT_KEYS)
        .count()
    )
    toggle_parity = "(coalesce(count, 0) % 2 = 1)"
    return splits.join(toggle_counts, _SPLIT_KEYS, "left").select(
        *splits.columns,
        *alias_columns(
            from_outside=f"coalesce(certainly_inside, false) <> {toggle_parity}",
            from_inside=f"coalesce(certainly_inside, true) <> {toggle_parity}",
        ),
    )


def _resolve_quote_states(splits: DataFrame) -> DataFrame:
    """Add each split's actual initial and final quote states as ``starts_inside`` and ``ends_inside``.

    They are derived from the most recent split whose final state is independent of its initial state,
    and the parity of the number of splits that have toggled the state since.
    """
    file_window = _file_order_window()
    toggle_parity = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(file_window) % 2
        == 1
    )
    known_base_state = F.expr(
        "if(from_outside = from_inside, from_outside <> turned, NULL)"
    )
    base_state = F.coalesce(
        F.last(known_base_state, ignorenulls=True).over(file_window), F.lit(False)
    )
    with_end_state = splits.withColumn("turned", toggle_parity).withColumn(
        "ends_inside", base_state != F.col("turned")
    )
    resolved_splits = with_end_state.withColumn(
        "starts_inside", F.lag("ends_inside", default=False).over(file_window)
    )
    return resolved_splits.drop("from_outside", "from_inside", "turned")


def _file_order_window(*order_columns: str) -> WindowSpec:
    return Window.partitionBy("file").orderBy("split", *order_columns)
