SELECT
    referee_phone,
    referral_id,
    row_number() OVER attempts AS attempt_no,
    lag(referral_id) OVER attempts AS previous_referral_id,
    first_value(referral_id) OVER attempts AS first_referral_id,
    (micros - lag(micros) OVER attempts) // 1000000 AS seconds_since_previous
FROM (
    SELECT referee_phone, referral_id, epoch_us(min(referral_at)) AS micros
    FROM clean_referrals
    WHERE referee_phone IS NOT NULL
    GROUP BY ALL
)
WINDOW attempts AS (PARTITION BY referee_phone ORDER BY micros, referral_id)
QUALIFY attempt_no > 1
