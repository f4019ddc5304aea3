"""Upsert uploaded corrections into a stored table of each referral's latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.joins import join
from vouchline.operators.ranking import latest_per_key
from vouchline.plans.uploads.referrals import parse_uploaded_referrals
from vouchline.schema import RAW_COLUMNS, REFERRALS, cleaned_columns, to_ddl
from vouchline.sources.exports import read_usable
from vouchline.sources.scratch import materialize, resolve_output_folder
from vouchline.sources.storage import join_path
from vouchline.sources.stored import KeyedTable
from vouchline.sources.uploads import read_uploads

_COLUMNS = list(RAW_COLUMNS[REFERRALS])


def latest_referrals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the latest referrals table. ``change_kind`` records how each row changed since the initial load."""
    schema = to_ddl({**cleaned_columns(REFERRALS), "change_kind": "string"})
    return KeyedTable(
        spark, join_path(output_dir, "latest_referrals"), schema, ["referral_id"]
    )


def initialize_table(table: KeyedTable, referrals: DataFrame) -> None:
    """Load the table with the latest version of each typed referral."""
    table.replace_all(
        _get_latest_referrals(referrals).withColumn("change_kind", F.lit("unchanged"))
    )


def merge_referrals(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert only the rows that are new or supersede the stored version of their referral.

    Versions are compared by ``updated_at``, then the other columns, so merges are idempotent and order-independent.
    """
    latest_updates = materialize(_get_latest_referrals(updates))
    precedence = F.struct(
        "updated_at", *(name for name in _COLUMNS if name != "updated_at")
    )
    existing_df = join(
        table.read(), latest_updates.select("referral_id"), "referral_id", "semi"
    ).select(
        "referral_id", precedence.alias("held"), F.col("change_kind").alias("held_kind")
    )
    change_kind = (
        "if(held_kind IS NULL OR held_kind = 'inserted', 'inserted', 'updated')"
    )
    table.replace_keys(
        join(latest_updates, existing_df, "referral_id")
        .filter(F.isnull("held") | (precedence > F.col("held")))
        .withColumn("change_kind", F.expr(change_kind))
    )


def _get_latest_referrals(referrals: DataFrame) -> DataFrame:
    return latest_per_key(referrals.select(*_COLUMNS), "referral_id", "updated_at")


def upsert_referrals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge uploaded corrections into the latest referrals table, initializing it if it does not exist."""
    table = latest_referrals_table(
        spark, resolve_output_folder(spark, output_dir, "upsert")
    )
    if not table.exists():
        initialize_table(table, read_usable(spark, data_dir, REFERRALS))
    merge_referrals(table, parse_uploaded_referrals(read_uploads(spark, data_dir)))
    return table.read()
