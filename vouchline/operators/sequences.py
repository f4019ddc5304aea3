"""Process each key's rows in order without sending all rows of a hot key to one task.

Regular keys use a window. Hot keys are range-partitioned, each partition is processed independently,
and a table of at most two rows per partition then carries state across the partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join
from vouchline.operators.skew import apply_per_key
from vouchline.sources.scratch import materialize


def add_sequence_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    crowded: bool,
    state: Sequence[str] = (),
) -> DataFrame:
    """Sort the rows of each non-null ``key`` ascending by ``order_by`` and add four columns.

    * ``run_no`` numbers the runs of consecutive rows with equal ``state`` from 1. The state defaults
      to the ``order_by`` columns, which makes this the row number if they are unique.
    * ``previous`` is the previous row's state, as a struct; null on the key's first row.
    * ``first`` is the state of the key's first row.
    * ``is_last`` is true on the key's last row.

    Set ``crowded`` if the input may contain hot keys, as detected by ``skew.apply_per_key``.
    """
    state = list(state or order_by)
    return (
        _sequence_by_range_partition(df, key, order_by, state)
        if crowded
        else _sequence_by_window(df, [key], order_by, state)
    )


def add_next_event_time(
    points: DataFrame, events: DataFrame, key: str, time_col: str, event_time_col: str
) -> DataFrame:
    """Add to each point the earliest ``event_time_col`` for its key that is strictly later than ``time_col``.

    Points and events are unioned and sorted rather than joined, which avoids a many-to-many row explosion.
    Points with a null key are dropped.
    """
    timestamp = F.coalesce(time_col, event_time_col)
    is_point = F.isnull(event_time_col)
    timeline = union_all([points, events.select(key, event_time_col)])

    def fill_next_event_time(df: DataFrame, crowded: bool) -> DataFrame:
        df = df.withColumns({"_moment": timestamp, "_is_point": is_point})
        if crowded:
            runs = _sequence_by_range_partition(
                df, key, ["_moment", "_is_point"], [event_time_col]
            )
            next_events = runs.filter("NOT _is_point").selectExpr(
                key, "run_no - 1 AS run_no", event_time_col
            )
            df = join(
                runs.drop(event_time_col), next_events.distinct(), [key, "run_no"]
            )
        else:
            desc_window = Window.partitionBy(key).orderBy(
                F.desc("_moment"), F.desc("_is_point")
            )
            df = df.withColumn(event_time_col, F.min(event_time_col).over(desc_window))
        return df.filter("_is_point").select(*points.columns, event_time_col)

    return apply_per_key(timeline, key, fill_next_event_time)


def as_of_join(
    points: DataFrame, versions: DataFrame, key: str, *, at: str, since: str
) -> DataFrame:
    """Add to each point the latest ``version`` of its key as of the time in its ``at`` column.

    ``version`` is a row of ``versions`` as a struct, or null if none starts at or before the point.
    Versions must be unique by ``key`` and ``since``. Points with a null key or time match nothing.

    Both sides are unioned and evenly range-partitioned, regardless of key boundaries. Each partition is
    forward-filled independently, then falls back to the last version from the preceding partitions.
    """
    valid_versions = versions.dropna(subset=[key, since])
    timeline = union_all(
        [
            valid_versions.select(
                key,
                *alias_columns(
                    _moment=F.col(since), _is_point="false", version=F.struct("*")
                ),
            ),
            points.select(
                key,
                *alias_columns(
                    _moment=F.col(at), _is_point="true", _point=F.struct("*")
                ),
            ),
        ]
    )
    order_by = [key, "_moment", "_is_point"]
    partitioned = timeline.repartitionByRange(*order_by, F.hash("_point")).withColumn(
        "_range", F.spark_partition_id()
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range bounds are sampled, so materialize the result before reading it twice.
    filled = materialize(
        partitioned.withColumn("version", F.last("version", True).over(running_window))
    )

    last_version = F.max_by("version", F.when(~F.col("_is_point"), F.struct(*order_by)))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    boundary_state = filled.groupBy("_range").agg(last_version.alias("_last"))
    boundary_state = boundary_state.select(
        "_range", F.last("_last", True).over(preceding_window).alias("_carried")
    )
    candidate = F.coalesce("version", "_carried")
    joined = filled.filter("_is_point").join(F.broadcast(boundary_state), "_range")
    return joined.select(
        "_point.*", F.when(candidate[key] == F.col(key), candidate).alias("version")
    )


def _sequence_by_window(
    df: DataFrame, keys: list[str], order_by: Sequence[str], state: list[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = F.struct(*state)
    with_previous = df.withColumns(
        {
            "previous": F.lag(current).over(window),
            "first": F.first(current).over(running_window),
            "is_last": F.lead(F.lit(False), default=True).over(window),
        }
    )
    return with_previous.withColumn(
        "run_no",
        F.count_if(~current.eqNullSafe(F.col("previous"))).over(running_window),
    )


def _sequence_by_range_partition(
    df: DataFrame, key: str, order_by: Sequence[str], state: list[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result before reading it twice.
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    sequenced = materialize(
        _sequence_by_window(partitioned, ["_range", key], order_by, state)
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
    boundary_state = F.broadcast(_compute_boundary_state(sequenced, key, state))
    return sequenced.join(boundary_state, ["_range", key], "left").select(
        *df.columns,
        *alias_columns(
            previous="coalesce(previous, _state_before)",
            first="coalesce(_first_state, first)",
            is_last="is_last AND _next_range IS NULL",
            run_no="run_no + coalesce(_runs_before, 0)",
        ),
    )


def _compute_boundary_state(
    sequenced: DataFrame, key: str, state: list[str]
) -> DataFrame:
    """Compute the cross-partition state for the first and last key of each range partition."""
    segment = F.struct(
        key, *alias_columns(head="first", tail=F.struct(*state), runs="run_no")
    )
    boundary_segments = (
        sequenced.filter("is_last")
        .groupBy("_range")
        .agg(F.array_distinct(F.array(F.min(segment), F.max(segment))).alias("pieces"))
        .select("_range", F.inline("pieces"))
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    with_previous = boundary_segments.withColumn(
        "_state_before", F.lag("tail").over(key_window)
    )
    new_runs = F.expr("runs - int(head <=> _state_before)")
    return with_previous.select(
        "_range",
        key,
        "_state_before",
        *alias_columns(
            _first_state=F.first("head").over(key_window),
            _next_range=F.lead("_range").over(key_window),
            _runs_before=F.sum(new_runs).over(key_window) - F.col("runs"),
        ),
    )
