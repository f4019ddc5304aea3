SELECT id, @text(description) AS description, @time(created_at) AS created_at
FROM user_referral_statuses
