"""Build each referral's verdict history from the times its versions, payments and grants became known.

A referral is evaluated only at its change points, the timestamps at which its state can change. Each
change point is matched to its payment with an as-of join, carrying only the columns the rules need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import resolve_timezone, to_local_time, truncate_to_month
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import join, skew_join
from vouchline.operators.ranking import top_per_key
from vouchline.operators.sequences import (
    add_sequence_columns,
    as_of_join,
    add_next_event_time,
)
from vouchline.operators.skew import SkewLimits, find_frequent_keys, apply_per_key
from vouchline.plans.validation.enrichment import enrich, add_local_times
from vouchline.plans.validation.lookups import Lookups
from vouchline.plans.validation.report import read_verdict_tables
from vouchline.plans.validation.rules import AS_OF, DEFAULT_POLICY, VERDICT, apply_rules
from vouchline.schema import NEW_MEMBERSHIP, PAYMENTS, REFERRALS
from vouchline.session import COMPACT_CODEC, run_concurrently
from vouchline.sources.exports import Tables
from vouchline.sources.scratch import materialize, materialize_result

STATE_COLUMNS = (
    "referral_status",
    "transaction_status",
    "reward_value",
    "referee_reward_granted",
    VERDICT,
)

_KEY = "transaction_id"
_CLAIM_KEYS = [_KEY, "referral_at"]
# Used only as tie-breakers between rows with the same timestamp.
_REFEREE_COLUMNS = ("referee_id", "referee_name", "referee_phone")


def build_verdict_history(tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return one row per referral and period of unchanged ``STATE_COLUMNS``. The last period is open-ended."""
    period_starts = materialize_result(
        lambda: _find_state_changes(
            _compute_states(tables, as_of), "referral_id", "from_at", STATE_COLUMNS
        ),
        COMPACT_CODEC,
    )
    periods = add_next_event_time(
        period_starts,
        period_starts.withColumnRenamed("from_at", "until_at"),
        "referral_id",
        "from_at",
        "until_at",
    )
    return periods.selectExpr(
        "referral_id", "run_no AS period_no", "from_at", "until_at", *STATE_COLUMNS
    )


def _compute_states(tables: Tables, as_of: date) -> DataFrame:
    """Compute each referral's ``STATE_COLUMNS`` at every change point (``from_at``)."""
    lookups = Lookups.of_latest_versions(tables)
    # A grant with a null timestamp is treated as always in effect.
    grants = lookups.grants.groupBy("referral_id").agg(
        *alias_columns(
            granted_at="min(created_at)", always_granted="bool_or(created_at IS NULL)"
        )
    )
    to_materialize = [
        _versions(tables.usable(REFERRALS), grants),
        _max_row_per_key(tables.usable(PAYMENTS), [_KEY, "transaction_at"]).drop(
            "transaction_location"
        ),
    ]
    versions, payments = run_concurrently(tables.spark, materialize, to_materialize)

    def filter_to_effective_versions(df: DataFrame) -> DataFrame:
        is_effective = "from_at >= known_at AND coalesce(from_at < superseded_at, true)"
        was_granted = F.expr("coalesce(always_granted OR granted_at <= from_at, false)")
        helper_columns = ("known_at", "superseded_at", "granted_at", "always_granted")
        return (
            df.filter(is_effective)
            .withColumn("was_granted", was_granted)
            .drop(*helper_columns)
        )

    # Duplicate change points have the same state, so they start at most one period.
    referral_points = filter_to_effective_versions(
        versions.withColumn(
            "from_at", F.explode(F.array_distinct(F.array("known_at", "granted_at")))
        )
    )
    payment_points = filter_to_effective_versions(
        _join_payment_times(versions, payments)
    )
    points_with_transaction_id = union_all(
        [referral_points.filter(F.isnotnull(_KEY)), payment_points]
    )
    joined_points = as_of_join(
        points_with_transaction_id, payments, _KEY, at="from_at", since="transaction_at"
    )
    null_columns = {name: F.lit(None) for name in (*_REFEREE_COLUMNS, "updated_at")}
    change_points = union_all(
        [joined_points, referral_points.filter(F.isnull(_KEY))]
    ).withColumns(null_columns)

    static_lookups = replace(
        lookups,
        **{
            name: getattr(lookups, name).limit(0)
            for name in ("payments", "log_sources", "grants")
        },
    )
    passthrough_columns = ["from_at", "version", "was_granted"]
    enriched = enrich(
        change_points, static_lookups, DEFAULT_POLICY.lead_key, passthrough_columns
    ).withColumns(
        {
            name: F.col("version")[name]
            for name in lookups.payments.columns
            if name != _KEY
        }
        | {"referee_reward_granted": F.col("was_granted")}
    )
    validated = apply_rules(
        add_local_times(enriched, DEFAULT_POLICY.default_zone), as_of
    )
    return materialize(validated.select("referral_id", "from_at", *STATE_COLUMNS))


def _versions(referrals: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each referral's versions, effective from ``known_at`` to ``superseded_at``, joined to its grant.

    A row with a null ``updated_at`` ranks below all other rows, so it is effective only until the first update.
    """

    def drop_stale_versions(df: DataFrame) -> DataFrame:
        takes_effect = (
            "updated_at IS NOT NULL OR coalesce(known_at < first_update, true)"
        )
        return df.filter(takes_effect).drop("updated_at", "first_update")

    def build_version_intervals(subset: DataFrame, is_skewed: bool) -> DataFrame:
        deduplicated = _max_row_per_key(
            subset, ["referral_id", "known_at"], first="updated_at"
        ).drop(*_REFEREE_COLUMNS)
        if is_skewed:
            first_updates = subset.groupBy("referral_id").agg(
                F.min("updated_at").alias("first_update")
            )
            versions = materialize(
                drop_stale_versions(join(deduplicated, first_updates, "referral_id"))
            )
            next_versions = versions.withColumnRenamed("known_at", "superseded_at")
            return join(
                add_next_event_time(
                    versions, next_versions, "referral_id", "known_at", "superseded_at"
                ),
                grants,
                "referral_id",
            )
        # Without salting, the join shares its shuffle with the ranking and both windows.
        referral_window = Window.partitionBy("referral_id")
        versions = drop_stale_versions(
            deduplicated.withColumn(
                "first_update", F.min("updated_at").over(referral_window)
            )
        )
        versions = versions.withColumn(
            "superseded_at",
            F.lead("known_at").over(referral_window.orderBy("known_at")),
        )
        return versions.join(grants, "referral_id", "left")

    return apply_per_key(
        referrals.withColumn("known_at", F.coalesce("updated_at", "referral_at")),
        "referral_id",
        build_version_intervals,
    )


def _join_payment_times(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each version to the payment times (``from_at``) at which it must be re-evaluated.

    For transaction ids with only a few payments, joining all of them is cheaper than pruning them.
    """
    hot_keys = materialize(
        find_frequent_keys(
            payments, [_KEY], SkewLimits.of(payments.sparkSession).fan_out
        ).select(_KEY)
    )
    regular_payment_times = join(payments, hot_keys, _KEY, "anti").selectExpr(
        _KEY, "transaction_at AS from_at"
    )
    versions_with_transaction_id = versions.dropna(subset=[_KEY])
    skewed_versions, skewed_payments = run_concurrently(
        payments.sparkSession,
        lambda df: materialize(join(df, hot_keys, _KEY, "semi")),
        [versions_with_transaction_id, payments],
    )
    change_points = _find_payment_change_points(
        skewed_versions, skewed_payments
    ).distinct()
    return union_all(
        [
            join(versions_with_transaction_id, regular_payment_times, _KEY, "inner"),
            join(skewed_versions, change_points, _CLAIM_KEYS, "inner"),
        ]
    )


def _find_payment_change_points(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Find the payment times (``from_at``) at which rule results may change, per transaction id and referral time.

    A run of equivalent payments needs evaluating only at its start and where it reaches or passes the
    referral time. Outside the referral's month, equivalence depends only on the payment status and whether
    the timezone is known. The transaction type also matters within the month, and the timezone and offset
    matter only near a month boundary or offset transition.
    """
    referral_at = F.col("referral_at")
    transaction_at = F.col("transaction_at")
    zone = F.col("zone")
    margin = F.expr("INTERVAL 2 DAYS")

    def utc_offset(timestamp: Column) -> Column:
        return to_local_time(timestamp, zone) - timestamp

    def make_buckets(scope: Column, *months: Column) -> Column:
        return F.array_distinct(
            F.array(
                *(
                    F.struct(*alias_columns(scope=scope, month=month))
                    for month in months
                )
            )
        )

    annotated_payments = payments.withColumn(
        "zone", resolve_timezone("timezone_transaction")
    ).withColumns(
        {
            "has_zone": zone.isNotNull(),
            "is_new": F.col("transaction_type") == NEW_MEMBERSHIP,
            "month": truncate_to_month(to_local_time(transaction_at, zone)),
            "offset": utc_offset(transaction_at),
            "changing_clock": F.when(
                utc_offset(transaction_at - margin)
                != utc_offset(transaction_at + margin),
                F.struct(zone, utc_offset(transaction_at)),
            ),
        }
    )

    def find_run_starts(buckets: Column, *extra_state_columns: str) -> DataFrame:
        starts = _find_state_changes(
            annotated_payments,
            _KEY,
            "transaction_at",
            ["transaction_status", "has_zone", *extra_state_columns],
        )
        return starts.select(
            _KEY, transaction_at, zone, "offset", F.explode(buckets).alias("view")
        )

    any_month_buckets = make_buckets(F.lit("afar"), F.lit(None).cast("date"))
    current_and_previous_months = F.col("month"), F.coalesce("previous.month", "month")
    run_starts = [
        find_run_starts(any_month_buckets),
        find_run_starts(
            make_buckets(F.lit("mid-month"), *current_and_previous_months),
            "is_new",
            "month",
            "changing_clock",
        ),
        find_run_starts(
            make_buckets(F.lit("month end"), *current_and_previous_months),
            "is_new",
            "month",
            "zone",
            "offset",
        ),
    ]
    earliest_month = truncate_to_month(referral_at - margin)
    latest_month = truncate_to_month(referral_at + margin)
    referral_month_buckets = make_buckets(
        F.when(earliest_month == latest_month, "mid-month").otherwise("month end"),
        earliest_month,
        latest_month,
    )
    bucketed_referrals = (
        versions.select(*_CLAIM_KEYS)
        .dropna()
        .distinct()
        .withColumn(
            "view", F.explode(F.concat(any_month_buckets, referral_month_buckets))
        )
    )
    matched_starts = skew_join(
        bucketed_referrals, materialize(union_all(run_starts)), [_KEY, "view"], "inner"
    )

    thresholds = (referral_at, to_local_time(referral_at, zone) - F.col("offset"))
    microsecond = F.expr("INTERVAL 1 MICROSECOND")
    probe_times = F.explode(
        F.array_distinct(
            F.array(*thresholds, *(threshold - microsecond for threshold in thresholds))
        )
    ).alias("mark")
    threshold_crossings = add_next_event_time(
        matched_starts.select(*_CLAIM_KEYS, probe_times).dropna().distinct(),
        payments,
        _KEY,
        "mark",
        "transaction_at",
    )
    return union_all(
        df.select(*_CLAIM_KEYS, transaction_at.alias("from_at"))
        for df in (matched_starts, threshold_crossings)
    )


def _max_row_per_key(
    df: DataFrame, keys: list[str], first: str | None = None
) -> DataFrame:
    sort_order = [
        F.desc_nulls_last(name)
        for name in (first, *df.columns)
        if name and name not in keys
    ]
    return top_per_key(df, keys, sort_order, 1, "rank").drop("rank")


def _find_state_changes(
    df: DataFrame, key: str, time_column: str, state_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose state differs from the ``previous`` state for their key, numbered by ``run_no``."""

    def filter_to_run_starts(subset: DataFrame, is_skewed: bool) -> DataFrame:
        sequenced = add_sequence_columns(
            subset, key, [time_column], state=state_columns, crowded=is_skewed
        )
        return sequenced.filter(
            ~F.struct(*state_columns).eqNullSafe(F.col("previous"))
        ).select(*df.columns, "previous", "run_no")

    return apply_per_key(df, key, filter_to_run_starts)


def verdict_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconstruct each referral's verdict history so that any past verdict can be audited."""
    return build_verdict_history(read_verdict_tables(spark, data_dir), as_of)
