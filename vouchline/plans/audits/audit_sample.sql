SELECT
    referral_status,
    is_business_logic_valid,
    row_number() OVER (stratum ORDER BY sha256(referral_id))::INT AS sample_no,
    referral_id,
    count(*) OVER stratum AS stratum_size
FROM (SELECT DISTINCT referral_status, is_business_logic_valid, referral_id FROM validate_referrals)
WINDOW stratum AS (PARTITION BY referral_status, is_business_logic_valid)
QUALIFY sample_no <= 50
