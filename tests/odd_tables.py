"""Synthetic tables with far more nulls, duplicates, ties and malformed values than real exports.

Values are drawn from small pools so that keys collide and timestamps fall on rule boundaries.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.rows import (
    Rows,
    make_referral_log,
    make_lead,
    make_user_log,
    make_transaction,
    make_referral,
    make_reward,
    make_status,
)

# A month end in Indonesia, both of Denver's DST transitions, and ordinary days.
_TIMESTAMPS = [
    datetime(2025, 5, 31, 16, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 7, 30),
    datetime(2024, 12, 30, 23, 0),
    datetime(2025, 9, 10, 12, 0),
]
_OFFSET_SECONDS = [
    0,
    0,
    0.25,
    1,
    1800,
    1800.000001,
    2700,
    3600,
    3601,
    -1,
    86400,
    744 * 3600,
    365 * 86400,
]
_ZONES = ["Asia/Jakarta"] * 4 + [
    "Asia/Makassar",
    "America/Denver",
    "UTC",
    "GMT+7",
    "asia/jakarta",
]
_FLAGS = ["TRUE", "true", "\u00a0True\t", "FALSE", "false", "yes", "1"]
_DIRTY_VALUES = [
    None,
    None,
    "",
    "null",
    "1.#IND",
    " ",
    "2025-02-30",
    'a,"b"\r\nc\\',
    "\uff5e",
    "\U0001f3cb",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int, hot_key_rate: float = 0.0) -> str:
        return f"{prefix}{0 if rng.random() < hot_key_rate else rng.randrange(cardinality)}"

    def random_timestamp(base_index: int) -> str:
        timestamp = _TIMESTAMPS[base_index % len(_TIMESTAMPS)] + timedelta(
            seconds=choice(_OFFSET_SECONDS)
        )
        local_time = timestamp + timedelta(hours=5, minutes=30)
        return choice(
            [
                f"{timestamp.isoformat()}Z",
                str(timestamp),
                f"{local_time.isoformat()}+05:30",
            ]
        )

    def inject_dirty_data(rows: list[dict]) -> list[dict]:
        for row in rows:
            for column, value in row.items():
                if rng.random() < 0.04:
                    row[column] = (
                        None if isinstance(value, int) else choice(_DIRTY_VALUES)
                    )
        rows += [*rng.choices(rows, k=len(rows) // 8), dict.fromkeys(rows[0])]
        rng.shuffle(rows)
        return rows

    def random_referral() -> dict:
        transaction_index = rng.randrange(130)
        return make_referral(
            random_key("r", 260),
            referral_at=random_timestamp(transaction_index),
            updated_at=random_timestamp(transaction_index),
            referee_id=choice(
                [random_key("u", 60), random_key("l", 40), random_key("guest", 300)]
            ),
            referee_phone=random_key("phone", 400, hot_key_rate=0.1),
            referral_reward_id=choice(
                [None, None, "NaN", "1", "01", "2.0", "3", "2.5", "4"]
            ),
            referral_source=choice(
                ["User Sign Up", "Draft Transaction", "Lead", "Lead", "lead"]
            ),
            referrer_id=random_key("u", 45, hot_key_rate=0.3),
            transaction_id=choice([None, *[f"t{transaction_index}"] * 4]),
            user_referral_status_id=choice([1, 2, 2, 2, 3, 4, 9]),
        )

    referral_logs = [
        make_referral_log(
            random_key("r", 300, hot_key_rate=0.3),
            id=rng.randrange(-5, 400),
            source_transaction_id=choice([None, random_key("l", 45)]),
            created_at=random_timestamp(rng.randrange(5)),
            is_reward_granted=choice(_FLAGS),
        )
        for _ in range(600)
    ]
    transactions = [
        make_transaction(
            f"t{i}",
            transaction_status=choice(["PAID"] * 6 + ["REFUNDED", "VOID", "paid"]),
            transaction_at=random_timestamp(i),
            transaction_location=choice(["NORTH", "north", "SOUTH"]),
            timezone_transaction=choice(_ZONES),
            transaction_type=choice(["NEW"] * 5 + ["RENEWAL"]),
        )
        for i in [*rng.choices(range(120), k=170), *[1] * 6]
    ]
    user_logs = [
        make_user_log(
            random_key("u", 40, hot_key_rate=0.1),
            id=rng.randrange(-2, 12),
            phone_number=random_key("phone", 400, hot_key_rate=0.2),
            homeclub=choice(["NORTH", "NORTH", "NORTH", "SOUTH"]),
            timezone_homeclub=choice(["Asia/Makassar"] * 8 + ["local"]),
            membership_expired_date=choice(
                ["2025-12-09", "2025-12-08 23:59:59.5", *["2026-03-09"] * 4]
            ),
            is_deleted=choice(["false"] * 4 + ["no", "True"]),
        )
        for _ in range(130)
    ]
    leads = [
        make_lead(
            random_key("l", 40, hot_key_rate=0.3),
            id=rng.randrange(12),
            source_category=choice(["Online", "Offline", "online", None]),
            created_at=random_timestamp(rng.randrange(5)),
            timezone_location=choice([*_ZONES, None]),
            current_status=choice(["Opened", "Opened", "Won", "won", "Lost"]),
        )
        for _ in range(200)
    ]
    return {
        "user_referrals": inject_dirty_data(
            [make_referral("r0"), *(random_referral() for _ in range(400))]
        ),
        "user_referral_logs": inject_dirty_data(referral_logs),
        "paid_transactions": inject_dirty_data(transactions),
        "user_logs": inject_dirty_data(user_logs),
        "lead_log": inject_dirty_data(leads),
        "referral_rewards": [
            *(
                make_reward("1"),
                make_reward("1.0"),
                make_reward("2", "-5 days"),
                make_reward("2", "1,000 points"),
            ),
            *(
                make_reward("3", "0 days"),
                make_reward("4", "1.#IND"),
                make_reward("5", "9" * 20),
                make_reward(None),
            ),
        ],
        "user_referral_statuses": [
            *(
                make_status(1, "Menunggu"),
                make_status(2, "Berhasil"),
                make_status(2, "Berhasil"),
            ),
            *(
                make_status(3, "Tidak Berhasil"),
                make_status(3, "berhasil"),
                make_status(4, "null"),
            ),
        ],
    }


def make_edge_case_snapshot_times() -> Rows:
    """Build timestamps for most snapshot ids: duplicated, tied, unparseable, and at or just after referral times."""
    choice = random.Random(7).choice
    timestamps = [
        str(timestamp + timedelta(seconds=offset))
        for timestamp in _TIMESTAMPS
        for offset in (0, 0, 0.25)
    ]
    return [
        {
            "user_log_id": choice([None, *range(-2, 14)]),
            "snapshot_at": choice([*timestamps, None, "soon"]),
        }
        for _ in range(26)
    ]


def make_edge_case_measurements() -> Rows:
    """Build a table without cleaning rules that contains NaN, signed zeros and a timestamp in Denver's DST gap."""
    choice = random.Random(7).choice
    return [
        {
            "l_orderkey": i,
            "l_partkey": [9, 10, None, None][i % 4],
            "l_quantity": choice([0.0, -0.0, 1.5, float("nan"), None]),
            "l_returnflag": choice(["null", "", "A", None]),
            "l_shipdate": choice([_TIMESTAMPS[1], None]),
        }
        for i in range(128)
    ]
