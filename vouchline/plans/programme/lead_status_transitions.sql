WITH steps AS (
    SELECT
        lead_id,
        lag(current_status) OVER (PARTITION BY lead_id ORDER BY id, current_status) AS from_status,
        current_status AS to_status
    FROM clean_leads
    WHERE id IS NOT NULL AND lead_id IS NOT NULL AND current_status IS NOT NULL
)
SELECT
    from_status,
    to_status,
    count(*) AS moves,
    count(DISTINCT lead_id) AS leads,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS move_share
FROM steps
WHERE from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
