SELECT DISTINCT
    referral_id,
    referee_id,
    source_transaction_id,
    by_log.source_category AS category_by_log,
    by_referee.source_category AS category_by_referee,
    if(
        by_log.lead_id IS NULL,
        if(by_referee.lead_id IS NULL, 'neither', 'referee'),
        if(by_referee.lead_id IS NULL, 'log', 'both')
    ) AS matched_by
FROM clean_referrals
LEFT JOIN clean_referral_logs ON user_referral_id = referral_id
LEFT JOIN first_lead_rows by_log ON by_log.lead_id = source_transaction_id
LEFT JOIN first_lead_rows by_referee ON by_referee.lead_id = referee_id
WHERE referral_source = 'Lead'
