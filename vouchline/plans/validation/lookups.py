"""The six referral lookup tables, each reduced to what validation needs before it is joined."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import find_fan_out_keys, join, semi_join
from vouchline.operators.ranking import first_per_key, latest_per_key
from vouchline.operators.skew import is_small
from vouchline.schema import (
    LEADS,
    LOGS,
    MEMBERS,
    PAYMENTS,
    RAW_COLUMNS,
    REFERRALS,
    REWARDS,
    STATUSES,
)
from vouchline.session import run_concurrently
from vouchline.sources.exports import Tables, read_usable
from vouchline.sources.scratch import ScratchScope, ScratchTable, materialize

# For each lookup table, its join key and the corresponding foreign key on the referral.
LOOKUP_KEYS = {
    LOGS: ("user_referral_id", "referral_id"),
    PAYMENTS: ("transaction_id", "transaction_id"),
    MEMBERS: ("user_id", "referrer_id"),
    REWARDS: ("id", "referral_reward_id"),
    STATUSES: ("id", "user_referral_status_id"),
}

# The columns selected from each lookup, aliased to their names on an enriched referral.
_STATUS_COLUMNS = ("id AS user_referral_status_id", "description AS referral_status")
_REWARD_COLUMNS = ("id AS referral_reward_id", "reward_value")
_PAYMENT_COLUMNS = (
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "timezone_transaction",
    "transaction_type",
)
REFERRER_COLUMNS = (
    "user_id AS referrer_id",
    "membership_expired_date AS referrer_membership_expired",
    "is_deleted AS referrer_is_deleted",
    "timezone_homeclub AS referrer_timezone",
)
_LOG_SOURCE_COLUMNS = ("user_referral_id AS referral_id", "source_transaction_id")


@dataclass(frozen=True)
class Lookups:
    """Lookup tables joined to referrals. A key with multiple rows fans out the referral's rows."""

    statuses: DataFrame
    rewards: DataFrame
    payments: DataFrame
    referrers: DataFrame
    log_sources: DataFrame
    grants: DataFrame
    leads: DataFrame

    keys_with_few_matches: frozenset[str] = frozenset()
    """Join keys guaranteed to match only a few rows, which can skip fan-out detection."""

    @classmethod
    def of_all_versions(cls, tables: Tables) -> Lookups:
        """Build lookups with every distinct version of each record, so that conflicts stay visible."""
        return cls(
            statuses=tables.cleaned(STATUSES).selectExpr(*_STATUS_COLUMNS),
            rewards=tables.cleaned(REWARDS).selectExpr(*_REWARD_COLUMNS),
            payments=tables.cleaned(PAYMENTS).selectExpr(*_PAYMENT_COLUMNS),
            referrers=tables.usable(MEMBERS).selectExpr(*REFERRER_COLUMNS).distinct(),
            log_sources=tables.usable(LOGS).selectExpr(*_LOG_SOURCE_COLUMNS).distinct(),
            grants=get_grant_logs(tables.usable(LOGS)),
            leads=get_first_lead_entries(tables.usable(LEADS)),
        )

    @classmethod
    def of_latest_versions(cls, tables: Tables) -> Lookups:
        """Build lookups deduplicated to one row per key, so that joins do not fan out."""

        def get_latest_records(
            table_name: str, key: str, version_column: str
        ) -> DataFrame:
            return latest_per_key(tables.usable(table_name), key, version_column)

        log_sources = tables.usable(LOGS).selectExpr(*_LOG_SOURCE_COLUMNS)
        return cls(
            statuses=get_latest_records(STATUSES, "id", "created_at").selectExpr(
                *_STATUS_COLUMNS
            ),
            rewards=get_latest_records(REWARDS, "id", "created_at").selectExpr(
                *_REWARD_COLUMNS
            ),
            payments=get_latest_records(
                PAYMENTS, "transaction_id", "transaction_at"
            ).selectExpr(*_PAYMENT_COLUMNS),
            referrers=get_latest_records(MEMBERS, "user_id", "id").selectExpr(
                *REFERRER_COLUMNS
            ),
            log_sources=latest_per_key(
                log_sources.dropna(), "referral_id", "source_transaction_id"
            ),
            grants=get_grant_logs(tables.usable(LOGS)),
            leads=get_first_lead_entries(tables.usable(LEADS)),
            keys_with_few_matches=frozenset(
                {"referral_id", "referrer_id", "transaction_id"}
            ),
        )

    @property
    def by_key(self) -> dict[str, DataFrame]:
        """The lookups that can have any number of rows per key, indexed by join key."""
        return {
            "referral_id": self.log_sources,
            "transaction_id": self.payments,
            "referrer_id": self.referrers,
        }

    def fanning(self) -> dict[str, ScratchTable]:
        """Return the high fan-out key values for each lookup in ``by_key`` that has any."""
        keys_to_check = [
            key for key in self.by_key if key not in self.keys_with_few_matches
        ]
        results = run_concurrently(
            self.grants.sparkSession,
            lambda key: find_fan_out_keys(self.by_key[key], [key]),
            keys_to_check,
        )
        return {
            key: fan_out_keys
            for key, fan_out_keys in zip(keys_to_check, results)
            if fan_out_keys.count
        }

    def with_one_scan_of(
        self, logs: DataFrame, scope: ScratchScope | None = None
    ) -> Lookups:
        """Derive all log sources and grants from one aggregation of the usable ``logs``, for plans that join both.

        If ``scope`` is given, the aggregation is stored there so that multiple plans can reuse it.
        """
        aggregated_logs = (
            logs.filter("user_referral_id IS NOT NULL")
            .groupBy("user_referral_id", "source_transaction_id")
            .agg(*alias_columns(is_reward_granted="bool_or(is_reward_granted IS TRUE)"))
        )
        if scope:
            aggregated_logs = scope.hold(aggregated_logs)
        # This no-op filter keeps the flag in both branches, because Spark reuses only identical shuffles.
        log_sources = aggregated_logs.filter(
            "is_reward_granted IS NOT NULL"
        ).selectExpr(*_LOG_SOURCE_COLUMNS)
        return replace(
            self, log_sources=log_sources, grants=get_grant_logs(aggregated_logs)
        )

    def held_in(self, scope: ScratchScope) -> Lookups:
        """Store the payment and referrer lookups in ``scope`` so that they are computed once across plans."""
        return replace(
            self,
            payments=scope.hold(self.payments),
            referrers=scope.hold(self.referrers),
        )

    def with_lead(self, df: DataFrame, lead_key: str) -> DataFrame:
        """Join the leads on ``lead_key``, adding their timezone and source category as the ``lead`` struct."""
        leads = self.leads.selectExpr(
            f"lead_id AS {lead_key}",
            "struct(timezone_location, source_category) AS lead",
        )
        return join(df, leads, lead_key, scatter_by="referral_id")


def store_partitioned_lookups(
    lookups: Lookups, referrals: DataFrame, partition_column: str, lead_key: str
) -> Callable[[Column], Lookups]:
    """Materialize the lookups once, partitioned by the ``partition_column`` of the referrals that use each row.

    The returned function takes a filter selecting one partition and returns lookups that read only that partition.
    """

    def materialize_lookup(lookup_spec: tuple[DataFrame, str, str]) -> DataFrame:
        lookup, key, referral_column = lookup_spec
        referenced_keys = referrals.select(
            F.col(referral_column).alias(key), partition_column
        ).distinct()
        return materialize(
            join(lookup, referenced_keys, key, "inner").hint(
                "rebalance", partition_column
            ),
            partition_by=[partition_column],
        )

    lead_key_in_logs = lead_key in lookups.log_sources.columns
    log_sources = (
        lookups.with_lead(lookups.log_sources, lead_key)
        if lead_key_in_logs
        else lookups.log_sources
    )
    keyed_lookups = {
        "statuses": (lookups.statuses, "user_referral_status_id"),
        "rewards": (lookups.rewards, "referral_reward_id"),
        "payments": (lookups.payments, "transaction_id"),
        "referrers": (lookups.referrers, "referrer_id"),
        "log_sources": (log_sources, "referral_id"),
        "grants": (lookups.grants.select("referral_id").distinct(), "referral_id"),
    }
    lookup_specs = {
        name: (lookup, key, key) for name, (lookup, key) in keyed_lookups.items()
    }
    if not lead_key_in_logs:
        lookup_specs["leads"] = (lookups.leads, "lead_id", lead_key)
    materialized = dict(
        zip(
            lookup_specs,
            run_concurrently(
                referrals.sparkSession, materialize_lookup, lookup_specs.values()
            ),
        )
    )
    partitioned_lookups = replace(lookups, **materialized)
    low_fan_out_keys = frozenset(
        key
        for key, lookup in partitioned_lookups.by_key.items()
        if not find_fan_out_keys(lookup, [key, partition_column]).count
    )

    def select_partition(partition_filter: Column) -> Lookups:
        filtered = {
            name: lookup.filter(partition_filter).drop(partition_column)
            for name, lookup in materialized.items()
        }
        return replace(lookups, **filtered, keys_with_few_matches=low_fan_out_keys)

    return select_partition


def filter_to_referrals(referrals: DataFrame, tables: Tables) -> Tables:
    """Restrict the tables to the given referrals and, if that set is small, to the rows they reference.

    Each large table is then read once and filtered during the scan, which avoids a shuffle.
    """

    def filter_table(name: str, key: str, referenced_keys: DataFrame) -> DataFrame:
        raw_df = tables.raw(name)
        if is_small(raw_df) or not is_small(referenced_keys):
            return raw_df
        return materialize(semi_join(raw_df, referenced_keys.toDF(key), key))

    filtered_tables = {REFERRALS: referrals}
    for name in (LOGS, PAYMENTS, MEMBERS):
        key, referral_column = LOOKUP_KEYS[name]
        filtered_tables[name] = filter_table(
            name, key, referrals.select(referral_column)
        )
    lead_ids = referrals.select("referee_id").union(
        filtered_tables[LOGS].select("source_transaction_id")
    )
    return tables.replacing(
        {**filtered_tables, LEADS: filter_table(LEADS, "lead_id", lead_ids)}
    )


def get_grant_logs(logs: DataFrame) -> DataFrame:
    """Return the log rows that record a reward grant, keyed by ``referral_id``."""
    grant_logs = logs.filter("is_reward_granted AND user_referral_id IS NOT NULL")
    return grant_logs.withColumnRenamed("user_referral_id", "referral_id")


def get_latest_clubs(members: DataFrame) -> DataFrame:
    """Return the club and timezone from each member's latest snapshot, keyed by ``referrer_id``."""
    clubs = members.selectExpr(
        "user_id AS referrer_id", "id", "homeclub", "timezone_homeclub"
    )
    return latest_per_key(clubs, "referrer_id", "id").drop("id")


def get_first_lead_entries(leads: DataFrame) -> DataFrame:
    """Return each lead's entry with the lowest id, breaking ties on the other columns (ascending, nulls last)."""
    sort_columns = [
        name
        for name in RAW_COLUMNS[LEADS]
        if name != "lead_id" and name in leads.columns
    ]
    leads_with_id = leads.filter("lead_id IS NOT NULL")
    return first_per_key(
        leads_with_id, "lead_id", [F.asc_nulls_last(name) for name in sort_columns]
    )


def first_lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each lead's first entry, which supplies the timezone and source category for its referrals."""
    return get_first_lead_entries(read_usable(spark, data_dir, LEADS))
