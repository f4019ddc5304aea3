"""Schemas, column types and null rules for the referral programme's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

REFERRALS = "user_referrals"
LOGS = "user_referral_logs"
PAYMENTS = "paid_transactions"
MEMBERS = "user_logs"
LEADS = "lead_log"
REWARDS = "referral_rewards"
STATUSES = "user_referral_statuses"
UPLOADS = "csv_uploads"
SNAPSHOT_TIMES = "user_log_times"

# Schema of each raw export: its columns in table order, with their source types.
RAW_COLUMNS: dict[str, dict[str, str]] = {
    REFERRALS: {
        "referral_at": "string",
        "referral_id": "string",
        "referee_id": "string",
        "referee_name": "string",
        "referee_phone": "string",
        "referral_reward_id": "string",
        "referral_source": "string",
        "referrer_id": "string",
        "transaction_id": "string",
        "updated_at": "string",
        "user_referral_status_id": "bigint",
    },
    LOGS: {
        "id": "bigint",
        "user_referral_id": "string",
        "source_transaction_id": "string",
        "created_at": "string",
        "is_reward_granted": "string",
    },
    PAYMENTS: {
        "transaction_id": "string",
        "transaction_status": "string",
        "transaction_at": "string",
        "transaction_location": "string",
        "timezone_transaction": "string",
        "transaction_type": "string",
    },
    MEMBERS: {
        "id": "bigint",
        "user_id": "string",
        "name": "string",
        "phone_number": "string",
        "homeclub": "string",
        "timezone_homeclub": "string",
        "membership_expired_date": "string",
        "is_deleted": "string",
    },
    LEADS: {
        "id": "bigint",
        "lead_id": "string",
        "source_category": "string",
        "created_at": "string",
        "preferred_location": "string",
        "timezone_location": "string",
        "current_status": "string",
    },
    REWARDS: {
        "id": "string",
        "reward_value": "string",
        "created_at": "string",
        "reward_type": "bigint",
    },
    STATUSES: {
        "id": "bigint",
        "description": "string",
        "created_at": "string",
    },
}
TABLE_NAMES = tuple(RAW_COLUMNS)

VERDICT = "is_business_logic_valid"
# The columns of the validation report, in order.
REPORT_COLUMNS = {
    "referral_id": "string",
    "referrer_id": "string",
    "referee_id": "string",
    "referral_at": "timestamp_ntz",
    "referral_status": "string",
    "transaction_id": "string",
    "transaction_status": "string",
    "transaction_type": "string",
    "reward_value": "bigint",
    "referee_reward_granted": "boolean",
    "referrer_membership_expired": "timestamp_ntz",
    "referrer_is_deleted": "boolean",
    "referral_source_category": "string",
    VERDICT: "boolean",
}

# Values written by the source systems: referral statuses (in Indonesian), referral sources,
# payment statuses, the payment type of a first membership and the status of a converted lead.
SUCCESS = "Berhasil"
PENDING = "Menunggu"
FAILED = "Tidak Berhasil"
SIGN_UP = "User Sign Up"
DRAFT_TRANSACTION = "Draft Transaction"
LEAD = "Lead"
PAID, REFUNDED = "PAID", "REFUNDED"
NEW_MEMBERSHIP = "NEW"
WON = "Won"


class ColumnKind(str, Enum):
    """Logical type of a raw column."""

    TEXT = "text"
    TIME = "time"
    FLAG = "flag"
    WHOLE_NUMBER = "whole number"
    AMOUNT = "amount"


_CLEANED_TYPES = {
    ColumnKind.TEXT: "string",
    ColumnKind.TIME: "timestamp_ntz",
    ColumnKind.FLAG: "boolean",
    ColumnKind.WHOLE_NUMBER: "bigint",
    ColumnKind.AMOUNT: "bigint",
}

# A column name has the same logical type in every table, declared or not. Unlisted columns are plain text.
COLUMN_KINDS: dict[str, ColumnKind] = {
    "created_at": ColumnKind.TIME,
    "membership_expired_date": ColumnKind.TIME,
    "referral_at": ColumnKind.TIME,
    "transaction_at": ColumnKind.TIME,
    "updated_at": ColumnKind.TIME,
    "is_deleted": ColumnKind.FLAG,
    "is_reward_granted": ColumnKind.FLAG,
    "id": ColumnKind.WHOLE_NUMBER,
    "referral_reward_id": ColumnKind.WHOLE_NUMBER,
    "reward_type": ColumnKind.WHOLE_NUMBER,
    "user_referral_status_id": ColumnKind.WHOLE_NUMBER,
    "reward_value": ColumnKind.AMOUNT,
}

# A referral is unusable if any of these is null; its other columns are often empty by design.
CRITICAL_REFERRAL_COLUMNS = (
    "referral_at",
    "referral_id",
    "referral_source",
    "user_referral_status_id",
)
# Rows of these tables are only usable when every column is non-null.
COMPLETE_ROW_TABLES = (PAYMENTS, MEMBERS, REWARDS, STATUSES)
# For all other tables: the number of leading columns of which at least one must be non-null.
LEADING_KEY_COLUMNS = 2


@dataclass(frozen=True)
class NullRule:
    """Require all ``columns`` of a row to be non-null, or at least one if ``needs_all`` is false."""

    columns: tuple[str, ...]
    needs_all: bool = True


def get_null_rule(table_name: str, columns: Sequence[str]) -> NullRule:
    """Return the null rule for a table, restricted to the columns present."""
    if table_name == REFERRALS:
        return NullRule(
            tuple(name for name in columns if name in CRITICAL_REFERRAL_COLUMNS)
        )
    if table_name in COMPLETE_ROW_TABLES:
        return NullRule(tuple(columns))
    return NullRule(tuple(columns[:LEADING_KEY_COLUMNS]), needs_all=False)


def cleaned_columns(table_name: str) -> dict[str, str]:
    """Return a declared table's column names and their types after cleaning."""
    return {
        name: _CLEANED_TYPES[COLUMN_KINDS.get(name, ColumnKind.TEXT)]
        for name in RAW_COLUMNS[table_name]
    }


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
