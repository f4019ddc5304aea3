"""Audit keys with conflicting rows and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.text import quoted
from vouchline.operators.cleaning import passes_null_rule
from vouchline.operators.frames import (
    create_literal_df,
    alias_columns,
    union_all,
    union_tables,
)
from vouchline.operators.skew import apply_per_key
from vouchline.schema import (
    LEADS,
    LOGS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REWARDS,
    STATUSES,
    get_null_rule,
)
from vouchline.sources.exports import Tables, read_tables

# Each table's key, and the columns that are expected to differ between rows with the same key.
ENTITY_KEYS = {
    REFERRALS: ("referral_id", ()),
    PAYMENTS: ("transaction_id", ()),
    MEMBERS: ("user_id", ("id",)),
    LEADS: ("lead_id", ("id", "current_status")),
}


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str
    parent_key: str


FOREIGN_KEYS = (
    ForeignKey(REFERRALS, "user_referral_status_id", STATUSES, "id"),
    ForeignKey(REFERRALS, "referral_reward_id", REWARDS, "id"),
    ForeignKey(REFERRALS, "transaction_id", PAYMENTS, "transaction_id"),
    ForeignKey(REFERRALS, "referrer_id", MEMBERS, "user_id"),
    ForeignKey(LOGS, "user_referral_id", REFERRALS, "referral_id"),
)


def find_conflicts(
    table: DataFrame, key: str, ignored_columns: Sequence[str] = ()
) -> DataFrame:
    """Return keys with multiple distinct row versions and the columns that differ between them."""
    compared_columns = [
        name for name in table.columns if name != key and name not in ignored_columns
    ]
    # Comparing min and max avoids a distinct count per column.
    differs_template = "min({0}) <> max({0}) OR count({0}) BETWEEN 1 AND count(*) - 1"
    differing_names = (
        F.when(F.expr(differs_template.format(quoted(name))), name)
        for name in compared_columns
    )
    aggregates = alias_columns(
        row_count="sum(_copies)",
        versions="count(*)",
        differing_columns=F.concat_ws(",", *differing_names),
    )

    def compare_versions(df: DataFrame, _is_skewed: bool) -> DataFrame:
        versions = (
            df.distinct()
            .groupBy(key, *map(quoted, compared_columns))
            .agg(F.count("*").alias("_copies"))
        )
        return versions.groupBy(F.col(key).alias("key_value")).agg(*aggregates)

    return apply_per_key(table, key, compare_versions).filter("versions > 1")


def count_orphans(tables: Tables) -> DataFrame:
    """Count null, matched and orphaned rows for each foreign key.

    Child and parent keys are unioned and aggregated by value instead of joined, so hot keys are
    partially aggregated before the shuffle.
    """
    children = [
        _child_values(
            tables.cleaned(table), [fk for fk in FOREIGN_KEYS if fk.table == table]
        )
        for table in (REFERRALS, LOGS)
    ]
    parents = [_parent_values(tables.typed(fk.parent), fk) for fk in FOREIGN_KEYS]
    placeholder_rows = create_literal_df(
        tables.spark,
        [{"column_name": fk.column} for fk in FOREIGN_KEYS],
        "column_name string",
    )
    value_counts = (
        union_all([*children, *parents, placeholder_rows])
        .groupBy("column_name", "value")
        .agg(
            *alias_columns(
                uses="count(is_use)",
                known="count_if(kept) > 0",
                dropped="count_if(NOT kept) > 0",
            )
        )
        .withColumn("orphaned", F.expr("uses > 0 AND value IS NOT NULL AND NOT known"))
    )
    parent_by_column = F.create_map(
        *(F.lit(name) for fk in FOREIGN_KEYS for name in (fk.column, fk.parent))
    )
    return value_counts.groupBy("column_name").agg(
        *alias_columns(
            parent_table=parent_by_column[F.col("column_name")],
            row_count="sum(uses)",
            null_rows="sum(if(value IS NULL, uses, 0))",
            matched_rows="sum(if(value IS NOT NULL AND known, uses, 0))",
            orphan_rows="sum(if(orphaned, uses, 0))",
            orphan_keys="count_if(orphaned)",
            lost_in_cleaning="sum(if(orphaned AND dropped, uses, 0))",
        )
    )


def _child_values(cleaned: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    stack_args = ", ".join(f"'{fk.column}', string({fk.column})" for fk in foreign_keys)
    return cleaned.selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, value)",
        "true AS is_use",
    )


def _parent_values(typed: DataFrame, fk: ForeignKey) -> DataFrame:
    is_usable = passes_null_rule(get_null_rule(fk.parent, typed.columns))
    return typed.select(
        *alias_columns(
            column_name=F.lit(fk.column),
            value=f"string({fk.parent_key})",
            kept=is_usable,
        )
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrals, payments, members and leads that still have conflicting rows after cleaning."""
    tables = read_tables(spark, data_dir, *ENTITY_KEYS)
    return union_tables(
        {
            name: find_conflicts(tables.usable(name), *ENTITY_KEYS[name])
            for name in ENTITY_KEYS
        }
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each foreign key, and the orphans caused by cleaning."""
    names = dict.fromkeys(name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent))
    return count_orphans(read_tables(spark, data_dir, *names))
