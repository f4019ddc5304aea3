@cells(user_referrals, user_referrals)
UNION ALL @cells(user_referral_logs, user_referral_logs)
UNION ALL @cells(paid_transactions, paid_transactions)
UNION ALL @cells(user_logs, user_logs)
UNION ALL @cells(lead_log, lead_log)
UNION ALL @cells(referral_rewards, referral_rewards)
UNION ALL @cells(user_referral_statuses, user_referral_statuses)
