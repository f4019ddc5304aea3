"""Incrementally refresh a stored report by revalidating only the referrals affected by incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join, semi_join
from vouchline.plans.validation.lookups import LOOKUP_KEYS, filter_to_referrals
from vouchline.plans.validation.report import judge_referrals
from vouchline.plans.validation.rules import DEFAULT_POLICY, Policy
from vouchline.schema import LEADS, LOGS, REFERRALS, REPORT_COLUMNS, to_ddl
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.scratch import materialize, scratch_scope
from vouchline.sources.storage import join_path
from vouchline.sources.stored import KeyedTable


def report_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the stored report table. ``change_kind`` records how refreshes changed each referral's rows."""
    schema = to_ddl({**REPORT_COLUMNS, "change_kind": "string"})
    return KeyedTable(
        spark, join_path(output_dir, "stored_report"), schema, ["referral_id"]
    )


def store_report(
    table: KeyedTable, tables: Tables, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write a full report, which may be empty, as the baseline for incremental refreshes."""
    with scratch_scope() as scope:
        table.replace_all(
            judge_referrals(tables, policy, scope).withColumn(
                "change_kind", F.lit("unchanged")
            )
        )


def refresh_report(
    table: KeyedTable, tables: Tables, incoming: Tables, policy: Policy = DEFAULT_POLICY
) -> None:
    """Upsert the report rows changed by ``incoming``. ``tables`` is the full input, including ``incoming``.

    The tables are scanned in full, but only affected referrals are revalidated, and only those whose
    results changed are written. The refresh is idempotent: a rerun writes no rows.
    """
    if policy.legacy:
        raise ValueError(
            "one arrival can change every legacy verdict; store the report anew instead"
        )
    with scratch_scope() as scope:
        affected_ids = materialize(
            _find_affected_referrals(tables, incoming, policy.lead_key)
        )
        referrals = materialize(
            join(tables.raw(REFERRALS), affected_ids, "referral_id", "semi")
        )
        revalidated_df = judge_referrals(
            filter_to_referrals(referrals, tables), policy, scope
        )
        revalidated_df = materialize(revalidated_df.select(*REPORT_COLUMNS))
        changes = _find_changed_referrals(
            join(table.read(), affected_ids, "referral_id", "semi"), revalidated_df
        )
        table.replace_keys(join(revalidated_df, changes, "referral_id", "inner"))


def update_stored_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    incoming_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the report in ``output_dir`` for the rows in ``incoming_dir``, and return it.

    Falls back to a full rebuild from ``data_dir`` if ``incoming_dir`` is not given or no report exists.
    """
    table = report_table(spark, output_dir)
    tables = read_tables(spark, data_dir)
    if incoming_dir and table.exists():
        refresh_report(table, tables, read_tables(spark, incoming_dir), policy)
    else:
        store_report(table, tables, policy)
    return table.read()


def _find_affected_referrals(
    tables: Tables, incoming: Tables, lead_key: str
) -> DataFrame:
    """Return the distinct ids of the referrals that any incoming row could affect."""
    referrals = tables.typed(REFERRALS)
    affected_dfs = [incoming.typed(REFERRALS)]
    for name in incoming.names:
        if name == LOGS:
            affected_dfs.append(
                incoming.typed(LOGS).selectExpr("user_referral_id AS referral_id")
            )
        elif name == LEADS:
            logs = tables.typed(LOGS).withColumnRenamed(
                "user_referral_id", "referral_id"
            )
            leads = incoming.typed(LEADS).selectExpr(f"lead_id AS {lead_key}")
            affected_dfs.append(
                semi_join(
                    logs if lead_key in logs.columns else referrals, leads, lead_key
                )
            )
        elif name in LOOKUP_KEYS:
            key, referral_column = LOOKUP_KEYS[name]
            incoming_keys = incoming.typed(name).selectExpr(
                f"{key} AS {referral_column}"
            )
            affected_dfs.append(semi_join(referrals, incoming_keys, referral_column))
    return (
        union_all(df.select("referral_id") for df in affected_dfs).dropna().distinct()
    )


def _find_changed_referrals(
    stored_df: DataFrame, revalidated_df: DataFrame
) -> DataFrame:
    """Return the id and ``change_kind`` of referrals whose stored and revalidated rows differ, counting duplicates."""
    return (
        union_all([stored_df, revalidated_df])
        .groupBy(*REPORT_COLUMNS)
        .agg(
            *alias_columns(
                differs="count(change_kind) <> count_if(change_kind IS NULL)",
                in_first_report="count_if(change_kind <> 'new') > 0",
            )
        )
        .groupBy("referral_id")
        .agg(
            *alias_columns(
                differs="bool_or(differs)",
                change_kind="if(bool_or(in_first_report), 'changed', 'new')",
            )
        )
        .filter("differs")
        .drop("differs")
    )
