SELECT
    lead_id,
    EXISTS (SELECT 1 FROM clean_leads l WHERE l.lead_id = f.lead_id AND l.current_status = 'Won') AS won
FROM first_lead_rows f
WHERE created_at >= TIMESTAMP '2025-08-01'
