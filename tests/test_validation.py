"""Test the business rules with one hand-written referral per passing or failing scenario."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_tables
from tests.rows import (
    make_referral_log,
    make_lead,
    make_user_log,
    make_transaction,
    make_source_tables,
    make_referral,
    create_tables,
)
from vouchline.plans.validation.comparisons import compare_with_legacy
from vouchline.plans.validation.lookups import filter_to_referrals
from vouchline.plans.validation.report import build_report, judge_referrals
from vouchline.plans.validation.rules import RULES, SUCCESS_CONDITIONS, VERDICT, Policy
from vouchline.sources.exports import read_tables
from vouchline.sources.scratch import materialize

PENDING = {"user_referral_status_id": 1, "referral_reward_id": None}

PAYMENTS = [
    make_transaction(),
    make_transaction("void", transaction_status="VOID"),
    make_transaction("renewal", transaction_type="RENEWAL"),
    make_transaction("same instant", transaction_at="2025-03-10T08:00:00Z"),
    make_transaction("same second", transaction_at="2025-03-10T08:00:00.001Z"),
    make_transaction(
        "earlier", transaction_at="2025-03-10T07:59:59Z", transaction_status="VOID"
    ),
    make_transaction("next year", transaction_at="2026-03-11T08:00:00Z"),
    make_transaction("march in jakarta", transaction_at="2025-03-31T16:30:00Z"),
    make_transaction(
        "april",
        transaction_at="2025-03-31T16:30:00Z",
        timezone_transaction="Asia/Makassar",
    ),
    make_transaction(
        "clocks back",
        transaction_at="2025-11-02T08:10:00Z",
        timezone_transaction="America/Denver",
    ),
    make_transaction("bad zone", timezone_transaction="GMT+7"),
]
MEMBERS = [
    make_user_log(),
    make_user_log("expires today", membership_expired_date="2025-12-09"),
    make_user_log("expired", membership_expired_date="2025-12-08T23:59:59Z"),
    make_user_log("deleted", is_deleted="TRUE"),
]

# Case name -> (overrides to a valid successful referral, conditions expected to fail).
SUCCESS_CASES = {
    "unchanged": ({}, set()),
    "reward id as a decimal": ({"referral_reward_id": "1.0"}, set()),
    "paid within the second": ({"transaction_id": "same second"}, set()),
    "local month not over": ({"transaction_id": "march in jakarta"}, set()),
    "expiry on the day": ({"referrer_id": "expires today"}, set()),
    "unknown reward": ({"referral_reward_id": "8"}, {"rewarded"}),
    "not paid": ({"transaction_id": "void"}, {"paid"}),
    "not new": ({"transaction_id": "renewal"}, {"new"}),
    "paid at the same instant": ({"transaction_id": "same instant"}, {"after"}),
    "later but earlier on the wall clock": (
        {"transaction_id": "clocks back", "referral_at": "2025-11-02T07:50:00Z"},
        {"after"},
    ),
    "same month of another year": ({"transaction_id": "next year"}, {"same_month"}),
    "local month over": ({"transaction_id": "april"}, {"same_month"}),
    "unknown zone": ({"transaction_id": "bad zone"}, {"after", "same_month"}),
    "expired referrer": ({"referrer_id": "expired"}, {"membership_active"}),
    "deleted referrer": ({"referrer_id": "deleted"}, {"not_deleted"}),
    "unknown referrer": (
        {"referrer_id": "nobody"},
        {"membership_active", "not_deleted"},
    ),
    "never granted": ({}, {"granted"}),
}

# Case name -> (overrides to a valid successful referral, rules expected to match, expected verdict).
VALIDATION_CASES = {
    "pending": ({**PENDING, "transaction_id": None}, {"valid_pending_or_failed"}, True),
    "failed": (
        {**PENDING, "user_referral_status_id": 3, "transaction_id": "void"},
        {"valid_pending_or_failed"},
        True,
    ),
    "pending but paid": (
        PENDING,
        {"valid_pending_or_failed", "paid_without_reward"},
        False,
    ),
    "pending after its payment": (
        {**PENDING, "transaction_id": "earlier"},
        {"valid_pending_or_failed", "transaction_before_referral"},
        False,
    ),
    "rewarded with no status": (
        {"user_referral_status_id": 9},
        {"reward_without_success"},
        False,
    ),
    "rewarded with no payment": (
        {"transaction_id": None},
        {"reward_without_transaction"},
        False,
    ),
    "unrewarded success": (
        {"referral_reward_id": None, "transaction_id": "void"},
        {"success_without_reward"},
        False,
    ),
    "dangling payment": ({"transaction_id": "nowhere"}, set(), False),
}

# Case name -> (overrides to a referral with no payment, expected (time zone source, time zone, category)).
TIMEZONE_CASES = {
    "lead l1": ({"referral_source": "Lead"}, ("lead", "Asia/Jayapura", "Offline")),
    "lead l2": ({"referral_source": "Lead"}, ("lead", None, "Online")),
    "lead unknown": ({"referral_source": "Lead"}, ("referrer", "Asia/Makassar", None)),
    "sign-up l1": ({}, ("referrer", "Asia/Makassar", "Online")),
    "draft l1": (
        {"referral_source": "Draft Transaction", "referrer_id": None},
        ("default", "Asia/Jakarta", "Offline"),
    ),
}


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    referrals = [
        make_referral(name, **case[0])
        for name, case in (SUCCESS_CASES | VALIDATION_CASES).items()
    ]
    referrals += [
        make_referral(name, transaction_id=None, **case[0])
        for name, case in TIMEZONE_CASES.items()
    ]
    referral_logs = [
        make_referral_log(name)
        for name in SUCCESS_CASES | VALIDATION_CASES
        if name != "never granted"
    ]
    referral_logs += [
        make_referral_log(name, source_transaction_id=name.split()[-1])
        for name in TIMEZONE_CASES
    ]
    leads = [
        make_lead(id=2, source_category="Online", timezone_location="UTC"),
        make_lead(),
        make_lead("l2", source_category="Online", timezone_location=None),
    ]
    rows = make_source_tables(
        user_referrals=referrals,
        user_referral_logs=referral_logs,
        paid_transactions=PAYMENTS,
        user_logs=MEMBERS,
        lead_log=leads,
    )
    result = judge_referrals(create_tables(spark, **rows)).collect()
    assert len(result) == len(referrals)
    return {row.referral_id: row for row in result}


@pytest.mark.parametrize("name", SUCCESS_CASES)
def test_success_conditions(judged, name):
    expected_failures = SUCCESS_CASES[name][1]
    assert {
        condition
        for condition in SUCCESS_CONDITIONS
        if judged[name][condition] is False
    } == expected_failures
    assert judged[name][VERDICT] is (not expected_failures)


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_validation_rules(judged, name):
    _, expected_rules, expected_verdict = VALIDATION_CASES[name]
    assert {rule: judged[name][rule] for rule in RULES} == {
        rule: rule in expected_rules for rule in RULES
    }
    assert judged[name][VERDICT] is expected_verdict


@pytest.mark.parametrize("name", TIMEZONE_CASES)
def test_resolves_timezone_and_source_category(judged, name):
    row = judged[name]
    assert (
        row.zone_origin,
        row.effective_timezone,
        row.referral_source_category,
    ) == TIMEZONE_CASES[name][1]


def test_referral_is_invalid_when_lookup_tables_are_missing(spark):
    row = build_report(create_tables(spark, user_referrals=[make_referral()])).first()
    assert row[4:] == (
        None,
        "t1",
        None,
        None,
        0,
        False,
        datetime(1900, 1, 1),
        True,
        "Online",
        False,
    )


def test_invalid_input_raises_value_error(spark):
    with pytest.raises(ValueError, match="needs the table user_referrals"):
        build_report(create_tables(spark, user_logs=[make_user_log()]))
    with pytest.raises(ValueError, match="no usable rows"):
        build_report(
            create_tables(spark, user_referrals=[make_referral(referral_at="soon")])
        )
    tables = create_tables(spark, **make_source_tables())
    overrides = {"user_referrals": tables.raw("user_referrals").drop("referrer_id")}
    with pytest.raises(ValueError, match="lacks the columns referrer_id"):
        build_report(tables.replacing(overrides))


def test_policy_overrides_as_of_date_and_lead_join_key(spark):
    rows = make_source_tables(
        user_referrals=[make_referral(referral_source="Lead", referee_id="l1")]
    )
    policy = Policy(as_of=date(2026, 6, 2), lead_key="referee_id")
    assert build_report(create_tables(spark, **rows)).first()[-2:] == (None, True)
    assert build_report(create_tables(spark, **rows), policy).first()[-2:] == (
        "Offline",
        False,
    )


def test_prefiltering_large_lookup_tables_preserves_report(spark, sample_dir, settings):
    settings({"spark.vouchline.skew.smallInputBytes": 30_000})
    tables = read_tables(spark, sample_dir)
    subset_df = materialize(
        tables.raw("user_referrals").filter("referral_at LIKE '2025-03-1%'")
    )
    filtered_tables = filter_to_referrals(subset_df, tables)
    for name in ("user_referral_logs", "paid_transactions", "user_logs", "lead_log"):
        assert 0 < filtered_tables.raw(name).count() < tables.raw(name).count() / 4
    assert_same_rows(
        build_report(filtered_tables),
        build_report(tables.replacing({"user_referrals": subset_df})),
    )


@pytest.mark.parametrize("all_have_reward_ids", [False, True])
def test_legacy_comparison_matches_diff_of_full_reports(spark, all_have_reward_ids):
    rows = make_edge_case_tables()
    if all_have_reward_ids:
        rows["user_referrals"] = [
            row | {"referral_reward_id": "2"} for row in rows["user_referrals"]
        ]
    tables = create_tables(spark, **rows)
    counters = []
    for policy in (Policy(), Policy(legacy=True)):
        report = build_report(tables, policy).collect()
        counters.append(Counter(row.referral_id for row in report))
        counters.append(Counter(row.referral_id for row in report if row[VERDICT]))
    assert any(row.reward_value for row in report) is all_have_reward_ids
    comparison_rows = [
        (referral_id, *(counter[referral_id] for counter in counters))
        for referral_id in counters[0]
    ]
    assert_same_rows(
        compare_with_legacy(tables),
        [row for row in comparison_rows if row[1:3] != row[3:]],
    )
