"""Equi-joins that handle data skew from hot keys and null keys.

No broadcast hints are used: Spark broadcasts a side it knows to be small enough, and shuffles
otherwise. Every join also matches on a salt, which is 0 for non-null keys and serves two purposes:

* Rows with a null key match nothing but would all land in one partition. The salt distributes them.
* Adaptive query execution (AQE) splits a hot key only when both sides come directly from a shuffle.
  A side that was just grouped by the join key would skip its shuffle; the salt forces one.

AQE detects skew by a task's input bytes and never splits the right side of a left join.
``skew_join`` detects it by a task's output rows and splits both sides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.operators.skew import SkewLimits, find_frequent_keys
from vouchline.session import MAX_SHUFFLE_PARTITIONS, get_shuffle_partitions
from vouchline.sources.scratch import ScratchTable, materialize

# Salt grid cells are hash-partitioned, so the load is balanced only if each task gets several.
_CELLS_PER_TASK = 16


def join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    scatter_by: str | None = None,
) -> DataFrame:
    """Join on identically named keys, keeping the left side's key columns.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Hot keys are handled on either side of an
    inner join and on the left side of the others. If the left key is often null, pass a
    high-cardinality left column as ``scatter_by`` to salt those rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_aliases = {key: f"_right_{key}" for key in keys}
    left_salt = f"if({keys[0]} IS NULL, hash({scatter_by or 1}), 0)"
    right_salt = f"if({right_aliases[keys[0]]} IS NULL, 1, 0)"
    key_pairs = [*right_aliases.items(), (left_salt, right_salt)]
    condition = F.expr(
        " AND ".join(f"{left_key} = {right_key}" for left_key, right_key in key_pairs)
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    return joined.drop(*right_aliases.values())


def find_fan_out_keys(right: DataFrame, keys: Sequence[str]) -> ScratchTable:
    """Find the join keys whose estimated row count in a deduplicated ``right`` exceeds the fan-out limit."""
    return ScratchTable(
        find_frequent_keys(
            right, keys, SkewLimits.of(right.sparkSession).fan_out, distinct=True
        )
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    scatter_by: str | None = None,
    fanning: ScratchTable | None = None,
) -> DataFrame:
    """Run a ``left`` or ``inner`` join that handles any number of hot keys on either or both sides.

    A key whose output is too large for one task is salted over a grid. Each left row is hashed to a
    grid row and each right row to a grid column, so every pair is joined in exactly one cell.
    Pass the right side's ``find_fan_out_keys`` result as ``fanning`` if it is already computed.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fanning = fanning or find_fan_out_keys(right, keys)
    if fanning.count:
        left = materialize(left)
        grids = ScratchTable(_plan_salt_grids(left, fanning.rows, keys))
        if grids.count:
            return _salted_grid_join(left, right, keys, how, grids.rows)
    return join(left, right, keys, how, scatter_by=scatter_by)


def _plan_salt_grids(left: DataFrame, fanning: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``_height`` and ``_width`` of each skewed key's salt grid, minimising row replication."""
    rows_per_cell = math.ceil(
        SkewLimits.of(left.sparkSession).rows_per_task / _CELLS_PER_TASK
    )
    key_counts = (
        left.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*alias_columns(left_rows="double(count(*))"))
    )
    n_left = F.col("left_rows")
    n_right = F.coalesce("key_rows", F.lit(1))
    n_cells = F.least(
        F.ceil(n_left * n_right / rows_per_cell),
        F.lit(_CELLS_PER_TASK * MAX_SHUFFLE_PARTITIONS),
    )
    width = F.least(F.ceil(F.sqrt(n_cells * n_right / n_left)), n_cells, n_right)
    skewed_keys = key_counts.join(fanning, keys, "left").filter(n_cells > 1)
    return skewed_keys.select(
        *keys, *alias_columns(_height=F.ceil(n_cells / width), _width=width)
    )


def _salted_grid_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, grids: DataFrame
) -> DataFrame:
    n_cells = grids.agg(F.expr("sum(_height * _width)")).first()[0]
    n_partitions = max(
        min(n_cells // _CELLS_PER_TASK, MAX_SHUFFLE_PARTITIONS),
        get_shuffle_partitions(left.sparkSession),
    )
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))

    def salt_and_replicate(
        df: DataFrame, salt_axis: tuple[str, str], replica_axis: tuple[str, str]
    ) -> DataFrame:
        row_hash = F.hash(*df.columns)
        salt = F.when(has_null_key, row_hash).otherwise(
            F.pmod(row_hash, F.coalesce(salt_axis[1], F.lit(1)))
        )
        salted = join(
            df.withColumn("_lot", row_hash), grids, keys, scatter_by="_lot"
        ).withColumn(salt_axis[0], salt)
        replicated = salted.withColumn(
            replica_axis[0],
            F.expr(f"explode(sequence(0L, coalesce({replica_axis[1]}, 1) - 1))"),
        )
        # An explicit partition count stops AQE from coalescing small partitions.
        return replicated.repartition(n_partitions, *keys, "_row", "_column")

    salted_left = salt_and_replicate(
        left, salt_axis=("_row", "_height"), replica_axis=("_column", "_width")
    )
    salted_right = salt_and_replicate(
        right, salt_axis=("_column", "_width"), replica_axis=("_row", "_height")
    )
    flagged_right = salted_right.drop("_height", "_width").withColumn(
        "_matched", F.lit(True)
    )
    joined = salted_left.join(flagged_right, [*keys, "_row", "_column"], how)
    # A key with several grid columns is known to have matches, so drop its unmatched left replicas.
    filtered = joined.filter("_matched IS NOT NULL OR coalesce(_width, 1) = 1")
    return filtered.select(
        *left.columns, *(name for name in right.columns if name not in keys)
    )


def mark_matches(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    flag_col: str,
    *,
    scatter_by: str | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's keys exist in ``right``. Preserves the row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = right.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return join(left, right_keys, keys, scatter_by=scatter_by).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the left rows whose key exists in ``right``."""
    return join(left, right.select(key).distinct(), key, "semi")
