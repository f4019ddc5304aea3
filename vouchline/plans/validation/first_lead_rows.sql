SELECT *
FROM clean_leads
WHERE lead_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lead_id
    ORDER BY id, source_category, created_at, preferred_location, timezone_location, current_status
)
