WITH matches AS (
    SELECT
        referral_id,
        count(*) AS referral_rows,
        max((SELECT count(*) FROM clean_statuses WHERE id = user_referral_status_id))
            AS status_matches,
        max((SELECT count(*) FROM clean_rewards WHERE id = referral_reward_id)) AS reward_matches,
        max((SELECT count(*) FROM clean_transactions t WHERE t.transaction_id = r.transaction_id))
            AS transaction_matches,
        max((
            SELECT count(DISTINCT (membership_expired_date, is_deleted, timezone_homeclub))
            FROM clean_user_logs
            WHERE user_id = referrer_id
        )) AS referrer_matches,
        max((
            SELECT count(DISTINCT [source_transaction_id])
            FROM clean_referral_logs
            WHERE user_referral_id = referral_id
        )) AS log_sources
    FROM clean_referrals r
    GROUP BY referral_id
)
SELECT referral_id, report_rows, matches.* EXCLUDE referral_id, verdicts = 2 AS mixed_verdicts
FROM matches
JOIN (
    SELECT referral_id, count(*) AS report_rows, count(DISTINCT is_business_logic_valid) AS verdicts
    FROM validate_referrals
    GROUP BY referral_id
) USING (referral_id)
WHERE report_rows > 1
