SELECT
    @month(referral_at) AS referral_month,
    count(*) AS report_rows,
    count(*) FILTER (is_business_logic_valid) AS valid_rows,
    count(DISTINCT referral_id) AS referrals
FROM validate_referrals
GROUP BY referral_month
