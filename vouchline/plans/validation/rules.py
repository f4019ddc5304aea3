"""Business rules that determine whether a referral is valid.

Rules are built from conditions that evaluate to false rather than null on missing values. Otherwise
a pending referral without a payment would get a null verdict.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.schema import FAILED, NEW_MEMBERSHIP, PAID, PENDING, SUCCESS, VERDICT

# Default as-of date for membership checks. It is fixed so that runs are reproducible.
AS_OF = date(2025, 12, 9)


@dataclass(frozen=True)
class Policy:
    """Configuration for a validation run."""

    as_of: date = AS_OF
    """A membership is active unless it expired before the start of this day."""

    default_zone: str = "Asia/Jakarta"
    """Fallback time zone for a referral that gets none from its payment, lead or referrer."""

    lead_key: str = "source_transaction_id"
    """Join key from a lead referral to its lead: ``source_transaction_id`` or ``referee_id``."""

    legacy: bool = False
    """Reproduce legacy reports, which dropped rewards and members' deleted flags."""


DEFAULT_POLICY = Policy()

_CONDITIONS = {
    "successful": f"referral_status = '{SUCCESS}'",
    "pending_or_failed": f"referral_status IN ('{PENDING}', '{FAILED}')",
    "rewarded": "reward_value > 0",
    "has_transaction": "transaction_id IS NOT NULL",
    "paid": f"transaction_status = '{PAID}'",
    "new": f"transaction_type = '{NEW_MEMBERSHIP}'",
    "after": "local_transaction_at > local_referral_at",
    "before": "local_transaction_at < local_referral_at",
    "same_month": "transaction_month = referral_month",
    "membership_active": "referrer_membership_expired >= CAST({day} AS TIMESTAMP_NTZ)",
    "not_deleted": "NOT referrer_is_deleted",
    "granted": "referee_reward_granted",
}

# Conditions that must all hold for a referral that is marked successful.
SUCCESS_CONDITIONS = (
    "rewarded",
    "has_transaction",
    "paid",
    "new",
    "after",
    "same_month",
    "membership_active",
    "not_deleted",
    "granted",
)


def success_sql_excluding(*excluded_conditions: str) -> str:
    """Build the ``valid_success`` SQL predicate over validated rows, omitting the given conditions."""
    required_conditions = [
        name for name in SUCCESS_CONDITIONS if name not in excluded_conditions
    ]
    return " AND ".join(["successful", *required_conditions])


ACCEPTING_RULES = {
    "valid_success": success_sql_excluding(),
    "valid_pending_or_failed": "pending_or_failed AND NOT rewarded",
}
REJECTING_RULES = {
    "reward_without_success": "rewarded AND NOT successful",
    "reward_without_transaction": "rewarded AND NOT has_transaction",
    "paid_without_reward": "paid AND after AND NOT rewarded",
    "success_without_reward": "successful AND NOT rewarded",
    "transaction_before_referral": "before",
}
RULES = {**ACCEPTING_RULES, **REJECTING_RULES}


def apply_rules(localized_df: DataFrame, as_of: date | None) -> DataFrame:
    """Add a boolean column for each condition, each rule and the verdict.

    A row is valid if at least one rule accepts it and none rejects it. Memberships are checked on ``as_of``,
    or on each referral's UTC date if ``as_of`` is ``None``.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "date(referral_at)"
    condition_columns = {
        name: F.expr(f"coalesce({predicate.format(day=as_of_sql)}, false)")
        for name, predicate in _CONDITIONS.items()
    }
    verdict_sql = (
        f"({' OR '.join(ACCEPTING_RULES)}) AND NOT ({' OR '.join(REJECTING_RULES)})"
    )
    return (
        localized_df.withColumns(condition_columns)
        .withColumns({name: F.expr(rule) for name, rule in RULES.items()})
        .withColumn(VERDICT, F.expr(verdict_sql))
    )
