SELECT
    lead_id,
    max(id) AS last_id,
    first(current_status ORDER BY id DESC, current_status DESC) AS current_status,
    bool_or(current_status = 'Won') AS ever_won,
    min(created_at) AS created_at
FROM clean_leads
WHERE id IS NOT NULL AND lead_id IS NOT NULL AND current_status IS NOT NULL
GROUP BY lead_id
