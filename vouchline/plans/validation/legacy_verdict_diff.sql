WITH today (referral_id, report_rows, valid_rows) AS (
    SELECT referral_id, count(*), count(*) FILTER (is_business_logic_valid)
    FROM validate_referrals
    GROUP BY referral_id
),
legacy (referral_id, legacy_report_rows, legacy_valid_rows) AS (
    SELECT referral_id, count(*), count(*) FILTER (is_business_logic_valid)
    FROM legacy_referral_report
    GROUP BY referral_id
)
SELECT *
FROM today
JOIN legacy USING (referral_id)
WHERE report_rows <> legacy_report_rows OR valid_rows <> legacy_valid_rows
