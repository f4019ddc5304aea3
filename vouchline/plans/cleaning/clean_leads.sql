SELECT DISTINCT * FROM typed_leads WHERE id IS NOT NULL OR lead_id IS NOT NULL
