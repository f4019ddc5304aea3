"""Re-export every job with the ``(spark, data_dir)`` signature for library callers and the CLI."""

from vouchline.plans.abuse.anomalies import referrer_anomaly_scores
from vouchline.plans.abuse.claims import self_referrals, shared_transaction_claims
from vouchline.plans.abuse.timing import referral_bursts, repeat_referees
from vouchline.plans.audits.grants import grant_reconciliation, refunded_grants
from vouchline.plans.audits.keys import conflicting_keys, orphan_key_audit
from vouchline.plans.audits.labels import stray_label_spellings
from vouchline.plans.audits.verdicts import (
    audit_sample,
    invalid_reasons_by_month,
    join_fanout_audit,
    success_condition_failures,
)
from vouchline.plans.cleaning.losses import coercion_failures, rejected_rows
from vouchline.plans.cleaning.tables import (
    clean_all_tables,
    clean_referral_logs,
    clean_referrals,
    clean_transactions,
    clean_user_logs,
    title_case_referees,
)
from vouchline.plans.estimates.exports import approx_hot_keys, approx_raw_profile
from vouchline.plans.estimates.referrals import approx_payment_lag, approx_referee_reach
from vouchline.plans.maintenance.backfill import backfill_report_by_month
from vouchline.plans.maintenance.erasure import erase_deleted_members
from vouchline.plans.maintenance.upsert import upsert_referrals
from vouchline.plans.models.forecast import forecast_daily_referrals
from vouchline.plans.models.predictions import predict_referral_success, score_leads
from vouchline.plans.models.segments import referrer_segments
from vouchline.plans.network.clusters import linked_referral_clusters
from vouchline.plans.network.lineage import (
    circular_referrals,
    referral_chain_depth,
    referrer_influence,
)
from vouchline.plans.profiling.drift import monthly_profile_drift
from vouchline.plans.profiling.profiles import (
    profile_all_tables,
    profile_any_table,
    profile_summary,
    table_preview,
    top_values,
)
from vouchline.plans.programme.conversion import (
    club_referred_share,
    conversion_cohorts,
    referral_funnel,
)
from vouchline.plans.programme.histories import lead_status_transitions, member_history
from vouchline.plans.programme.referrers import (
    referrer_scorecard,
    reward_ledger,
    top_referrers_by_club,
)
from vouchline.plans.uploads.deliveries import clean_uploaded_files, load_csv_folders
from vouchline.plans.uploads.headers import (
    check_required_inputs,
    infer_csv_types,
    normalize_csv_headers,
)
from vouchline.plans.uploads.referrals import ingest_uploaded_referrals
from vouchline.plans.uploads.reports import (
    profile_each_delivery,
    validate_each_delivery,
)
from vouchline.plans.validation.comparisons import (
    as_of_sensitivity,
    lead_key_comparison,
    legacy_verdict_diff,
    timezone_sensitive_referrals,
)
from vouchline.plans.validation.history import verdict_history
from vouchline.plans.validation.lookups import first_lead_rows
from vouchline.plans.validation.membership import membership_at_referral_time
from vouchline.plans.validation.report import (
    current_referral_report,
    enrich_referrals,
    export_report_csv,
    legacy_referral_report,
    referral_local_times,
    referral_rule_flags,
    validate_referrals,
    validation_summary,
)
from vouchline.streaming.monitors import stream_lead_status, stream_payment_quality
from vouchline.streaming.referrals import (
    stream_payment_match,
    stream_validate_referrals,
)
from vouchline.streaming.reward_checks import (
    stream_clean_referral_logs,
    stream_grant_state,
    stream_retry_sessions,
)

__all__ = [
    "approx_hot_keys",
    "approx_payment_lag",
    "approx_raw_profile",
    "approx_referee_reach",
    "as_of_sensitivity",
    "audit_sample",
    "backfill_report_by_month",
    "check_required_inputs",
    "circular_referrals",
    "clean_all_tables",
    "clean_referral_logs",
    "clean_referrals",
    "clean_transactions",
    "clean_uploaded_files",
    "clean_user_logs",
    "club_referred_share",
    "coercion_failures",
    "conflicting_keys",
    "conversion_cohorts",
    "current_referral_report",
    "enrich_referrals",
    "erase_deleted_members",
    "export_report_csv",
    "first_lead_rows",
    "forecast_daily_referrals",
    "grant_reconciliation",
    "infer_csv_types",
    "ingest_uploaded_referrals",
    "invalid_reasons_by_month",
    "join_fanout_audit",
    "lead_key_comparison",
    "lead_status_transitions",
    "legacy_referral_report",
    "legacy_verdict_diff",
    "linked_referral_clusters",
    "load_csv_folders",
    "member_history",
    "membership_at_referral_time",
    "monthly_profile_drift",
    "normalize_csv_headers",
    "orphan_key_audit",
    "predict_referral_success",
    "profile_all_tables",
    "profile_any_table",
    "profile_each_delivery",
    "profile_summary",
    "referral_bursts",
    "referral_chain_depth",
    "referral_funnel",
    "referral_local_times",
    "referral_rule_flags",
    "referrer_anomaly_scores",
    "referrer_influence",
    "referrer_scorecard",
    "referrer_segments",
    "refunded_grants",
    "rejected_rows",
    "repeat_referees",
    "reward_ledger",
    "score_leads",
    "self_referrals",
    "shared_transaction_claims",
    "stray_label_spellings",
    "stream_clean_referral_logs",
    "stream_grant_state",
    "stream_lead_status",
    "stream_payment_match",
    "stream_payment_quality",
    "stream_retry_sessions",
    "stream_validate_referrals",
    "success_condition_failures",
    "table_preview",
    "timezone_sensitive_referrals",
    "title_case_referees",
    "top_referrers_by_club",
    "top_values",
    "upsert_referrals",
    "validate_each_delivery",
    "validate_referrals",
    "validation_summary",
    "verdict_history",
]
