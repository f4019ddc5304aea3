SELECT
    homeclub,
    row_number() OVER (club ORDER BY valid_successes DESC, earned_reward DESC, referrer_id)::INT
        AS club_rank,
    referrer_id,
    valid_successes,
    earned_reward,
    valid_successes / sum(valid_successes) OVER club AS club_share
FROM referrer_scorecard
JOIN (
    SELECT user_id AS referrer_id, first(homeclub ORDER BY id DESC, homeclub DESC) AS homeclub
    FROM clean_user_logs
    GROUP BY user_id
) USING (referrer_id)
WHERE valid_successes > 0
WINDOW club AS (PARTITION BY homeclub)
QUALIFY club_rank <= 10
