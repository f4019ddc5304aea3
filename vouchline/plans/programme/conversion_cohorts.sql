WITH started AS (
    SELECT *, min(referral_at) OVER (PARTITION BY referral_id) AS started_at FROM clean_referrals
),
lags AS (
    SELECT
        referral_id,
        started_at,
        epoch_us(min(transaction_at) FILTER (transaction_status = 'PAID' AND transaction_at > started_at))
            - epoch_us(started_at) AS micros
    FROM started
    LEFT JOIN clean_transactions USING (transaction_id)
    GROUP BY referral_id, started_at
)
SELECT
    date_trunc('week', started_at)::DATE AS cohort_week,
    count(*) AS referrals,
    count(micros) AS paid,
    count(*) FILTER (micros <= 24 * 3600e6) AS paid_1_day,
    count(*) FILTER (micros <= 168 * 3600e6) AS paid_7_days,
    count(*) FILTER (micros <= 720 * 3600e6) AS paid_30_days,
    median(micros) / 1e6 AS median_lag_seconds
FROM lags
GROUP BY cohort_week
