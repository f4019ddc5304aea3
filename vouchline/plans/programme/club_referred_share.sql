WITH memberships AS (
    SELECT
        transaction_id,
        transaction_location,
        @local(transaction_at, timezone_transaction) AS paid_locally,
        EXISTS (SELECT 1 FROM clean_referrals r WHERE r.transaction_id = t.transaction_id) AS is_named
    FROM clean_transactions t
    WHERE transaction_status = 'PAID' AND transaction_type = 'NEW'
)
SELECT
    transaction_location,
    @month(paid_locally) AS local_month,
    count(DISTINCT transaction_id) AS new_memberships,
    count(DISTINCT transaction_id) FILTER (is_named) AS referred,
    referred / new_memberships AS referred_share
FROM memberships
GROUP BY transaction_location, local_month
