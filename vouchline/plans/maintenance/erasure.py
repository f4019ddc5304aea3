"""Erase deleted members' PII (names and phone numbers) from stored tables, preserving all rows and ids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import union_all, union_tables
from vouchline.operators.joins import mark_matches, semi_join
from vouchline.operators.ranking import first_per_key
from vouchline.plans.cleaning.tables import resolve_cleaned_folder
from vouchline.schema import MEMBERS, REFERRALS
from vouchline.session import run_concurrently
from vouchline.sources.exports import read_tables, table_path
from vouchline.sources.scratch import ScratchTable, resolve_output_folder, scratch_scope
from vouchline.sources.stored import write_table

log = logging.getLogger(__name__)

# Per table: (key, name column, phone column). Rows that share a key are erased together.
PII_COLUMNS = {
    MEMBERS: ("user_id", "name", "phone_number"),
    REFERRALS: ("referral_id", "referee_name", "referee_phone"),
}
_DISPLAY_COLUMNS = ("row_key", "person_name", "phone", "erased")


def erase_pii(members: DataFrame, referrals: DataFrame) -> dict[str, DataFrame]:
    """Return both cleaned tables with deleted members' PII set to null and an ``erased`` flag added.

    A member is deleted if any row with their highest ``id`` has ``is_deleted`` set. A referral is erased if any
    of its rows has that member's id, or any current or past phone, as the referee. Referrer matches are not erased.
    """
    latest_members = first_per_key(
        members, "user_id", [F.desc("id"), F.desc("is_deleted")]
    )
    deleted_ids = latest_members.filter("is_deleted").select("user_id")
    identifiers = {
        "referee_id": deleted_ids,
        "referee_phone": semi_join(members, deleted_ids, "user_id").select(
            "phone_number"
        ),
    }
    affected_df = union_all(
        semi_join(referrals, values.toDF(column), column)
        for column, values in identifiers.items()
    )

    def redact(df: DataFrame, table_name: str, keys: DataFrame) -> DataFrame:
        key, *pii_columns = PII_COLUMNS[table_name]
        flagged_df = mark_matches(df, keys, key, "erased")
        return flagged_df.withColumns(
            {column: F.when(~F.col("erased"), F.col(column)) for column in pii_columns}
        )

    return {
        MEMBERS: redact(members, MEMBERS, deleted_ids),
        REFERRALS: redact(referrals, REFERRALS, affected_df),
    }


def erase_deleted_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned members and referrals, then erase the names and phone numbers of deleted members.

    The redacted tables overwrite those in ``<output_dir>/cleaned``, leaving no other copy. The raw tables
    are never modified, so an interrupted run is safe to retry. Logs the erased row count for each table.
    """
    cleaned_dir = resolve_cleaned_folder(
        spark, data_dir, resolve_output_folder(spark, output_dir, "erasure")
    )
    tables = read_tables(spark, data_dir, *PII_COLUMNS)

    def write_cleaned(name: str) -> DataFrame:
        return write_table(tables.cleaned(name), table_path(cleaned_dir, name))

    with scratch_scope():
        # Materialize both results before either overwrites a table that the other reads.
        erased = run_concurrently(
            spark,
            _counted,
            erase_pii(*run_concurrently(spark, write_cleaned, PII_COLUMNS)).values(),
        )
        display_dfs = {}
        for name, table in zip(PII_COLUMNS, erased):
            stored_df = write_table(table.rows, table_path(cleaned_dir, name))
            log.info("erased %d rows of %s", table.count, name)
            display_dfs[name] = stored_df.select(*PII_COLUMNS[name], "erased").toDF(
                *_DISPLAY_COLUMNS
            )
    return union_tables(display_dfs)


def _counted(erased: DataFrame) -> ScratchTable:
    return ScratchTable(erased, counted=F.col("erased"))
