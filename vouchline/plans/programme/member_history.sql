WITH snapshots AS (
    SELECT
        *,
        row_number() OVER history AS place,
        state IS DISTINCT FROM lag(state) OVER history AS starts_run
    FROM (
        SELECT *, (homeclub, timezone_homeclub, membership_expired_date, is_deleted) AS state
        FROM clean_user_logs
    )
    WINDOW history AS (PARTITION BY user_id ORDER BY id, state)
),
runs AS (
    SELECT
        *,
        count(*) FILTER (starts_run) OVER (PARTITION BY user_id ORDER BY place) AS version_no,
        count(*) FILTER (starts_run) OVER (PARTITION BY user_id) AS versions
    FROM snapshots
)
SELECT
    user_id,
    version_no,
    homeclub,
    timezone_homeclub,
    membership_expired_date,
    is_deleted,
    min(id) AS first_id,
    max(id) AS last_id,
    count(*) AS snapshots,
    version_no = versions AS is_current
FROM runs
GROUP BY ALL
