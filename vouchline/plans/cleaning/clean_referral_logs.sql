SELECT DISTINCT * FROM typed_logs WHERE id IS NOT NULL OR user_referral_id IS NOT NULL
