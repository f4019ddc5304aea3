WITH deleted AS (
    SELECT user_id FROM clean_user_logs QUALIFY is_deleted AND id = max(id) OVER (PARTITION BY user_id)
),
concerned AS (
    SELECT referral_id
    FROM clean_referrals
    WHERE referee_id IN (SELECT user_id FROM deleted)
        OR referee_phone IN (SELECT phone_number FROM clean_user_logs JOIN deleted USING (user_id))
),
marked AS (
    SELECT 'user_logs' AS table_name, user_id AS row_key, name, phone_number,
        user_id IN (SELECT user_id FROM deleted) AS erased
    FROM clean_user_logs
    UNION ALL
    SELECT 'user_referrals', referral_id, referee_name, referee_phone,
        referral_id IN (SELECT referral_id FROM concerned)
    FROM clean_referrals
)
SELECT
    table_name,
    row_key,
    if(erased, NULL, name) AS person_name,
    if(erased, NULL, phone_number) AS phone,
    erased
FROM marked
