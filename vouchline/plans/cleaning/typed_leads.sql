SELECT
    id,
    @text(lead_id) AS lead_id,
    @text(source_category) AS source_category,
    @time(created_at) AS created_at,
    @text(preferred_location) AS preferred_location,
    @text(timezone_location) AS timezone_location,
    @text(current_status) AS current_status
FROM lead_log
