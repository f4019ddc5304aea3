"""Resumable backfill of the report into monthly partitions that can be rebuilt individually."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.clock import truncate_to_month
from vouchline.operators.frames import (
    create_empty_df,
    filter_without_pushdown,
    alias_columns,
)
from vouchline.plans.validation.enrichment import validate_with_lookups
from vouchline.plans.validation.lookups import Lookups, store_partitioned_lookups
from vouchline.plans.validation.report import apply_policy
from vouchline.plans.validation.rules import AS_OF, DEFAULT_POLICY, VERDICT, Policy
from vouchline.schema import REFERRALS, REPORT_COLUMNS, to_ddl
from vouchline.sources.exports import Tables, read_tables
from vouchline.sources.scratch import materialize, resolve_output_folder, scratch_scope
from vouchline.sources.storage import Storage, join_path, literal_path

MONTH = "referral_month"
_MARKER = "_COMPLETE"


class MonthlyReportTable:
    """A Parquet table partitioned by the UTC month of ``referral_at``.

    A marker file records that a partition is complete. Overwriting a partition deletes the marker
    along with the data, so a partially written partition is never treated as complete.

    Partition values are the first day of the month as a string, because placeholder timestamps can
    fall in the years 0 and 10000, which are outside Python's date range.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._storage = spark, Storage(spark)
        self._path = join_path(output_dir, "report_by_month")

    def complete_months(self) -> set[str]:
        markers = self._storage.matches(self._path, f"{MONTH}=*/{_MARKER}")
        return {
            marker.path.split("/")[-2].removeprefix(f"{MONTH}=") for marker in markers
        }

    def read(self) -> DataFrame:
        """Read all completed partitions."""
        paths = [
            literal_path(self._folder(month))
            for month in sorted(self.complete_months())
        ]
        schema = to_ddl(REPORT_COLUMNS)
        df = (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )
        return df.withColumn(MONTH, truncate_to_month(F.col("referral_at")))

    def write(self, report: DataFrame, month: str) -> None:
        """Overwrite one month's partition with ``report`` and mark it as complete."""
        report.select(*REPORT_COLUMNS).write.parquet(
            self._folder(month), mode="overwrite"
        )
        self._storage.touch(join_path(self._folder(month), _MARKER))

    def write_empty(self, month: str) -> None:
        """Clear a partition that no longer has referrals, leaving it unmarked for a later backfill."""
        create_empty_df(self._spark, to_ddl(REPORT_COLUMNS)).write.parquet(
            self._folder(month), mode="overwrite"
        )

    def _folder(self, month: str) -> str:
        return join_path(self._path, f"{MONTH}={month}")


def backfill(
    target: MonthlyReportTable,
    tables: Tables,
    policy: Policy = DEFAULT_POLICY,
    *,
    rebuild: Collection[date] = (),
) -> list[str]:
    """Write incomplete months and those in ``rebuild``, and return the non-empty months written.

    Each input is parsed once and partitioned by the months that use it. Months are then validated and
    committed one at a time, so an interrupted run loses at most the month in progress.
    """
    tables = apply_policy(tables, policy)
    month_col = F.col(MONTH)
    complete_months = target.complete_months()
    stale_months = {day.replace(day=1).isoformat() for day in rebuild}
    with_month_df = tables.usable(REFERRALS).withColumn(
        MONTH, truncate_to_month(F.col("referral_at")).cast("string")
    )
    with scratch_scope():
        pending_df = filter_without_pushdown(
            with_month_df, ~month_col.isin(*(complete_months - stale_months))
        ).distinct()
        referrals = materialize(
            pending_df.hint("rebalance", MONTH), partition_by=[MONTH]
        )
        pending_months = sorted(
            month for (month,) in referrals.select(month_col).distinct().collect()
        )
        for empty_month in (complete_months & stale_months).difference(pending_months):
            target.write_empty(empty_month)
        if pending_months:
            get_lookups = store_partitioned_lookups(
                Lookups.of_all_versions(tables), referrals, MONTH, policy.lead_key
            )
            for month in pending_months:
                target.write(
                    validate_with_lookups(
                        referrals.filter(month_col == month),
                        get_lookups(month_col == month),
                        policy,
                    ),
                    month,
                )
    return pending_months


def backfill_report_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: Collection[date] = (),
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill the report by month, resuming any interrupted run, and return counts per month."""
    target = MonthlyReportTable(
        spark, resolve_output_folder(spark, output_dir, "backfill")
    )
    tables = read_tables(spark, data_dir)
    backfill(target, tables, Policy(as_of=as_of), rebuild=rebuild)
    counts = alias_columns(
        report_rows="count(*)",
        valid_rows=f"count_if({VERDICT})",
        referrals="count(DISTINCT referral_id)",
    )
    return target.read().groupBy(MONTH).agg(*counts)
