SELECT
    referral_id,
    earned AND referee_reward_granted AS valid_success,
    is_open AND NOT is_rewarded AS valid_pending_or_failed,
    is_rewarded AND NOT is_success AS reward_without_success,
    is_rewarded AND transaction_id IS NULL AS reward_without_transaction,
    NOT is_rewarded AND is_paid AND is_after AS paid_without_reward,
    is_success AND NOT is_rewarded AS success_without_reward,
    is_before AS transaction_before_referral,
    is_business_logic_valid
FROM judged_referrals
