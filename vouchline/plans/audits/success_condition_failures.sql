WITH conditions AS (
    SELECT unnest([
        'rewarded', 'has_transaction', 'paid', 'new', 'after', 'same_month', 'membership_active',
        'not_deleted', 'granted'
    ]) AS condition_name, unnest(range(9)) AS place
),
tests AS (
    SELECT [
        is_rewarded, transaction_id IS NOT NULL, is_paid, is_new, is_after, is_same_month, is_active,
        NOT referrer_is_deleted, referee_reward_granted
    ]::INT[] AS results
    FROM judged_referrals
    WHERE is_success
)
SELECT
    condition_name,
    count(passed) AS checked_rows,
    count(*) FILTER (passed = 0) AS failing_rows,
    count(*) FILTER (passed = 0 AND passes = 8) AS sole_failure_rows
FROM conditions
LEFT JOIN (
    SELECT unnest(results) AS passed, unnest(range(9)) AS place, list_sum(results) AS passes FROM tests
) USING (place)
GROUP BY condition_name
