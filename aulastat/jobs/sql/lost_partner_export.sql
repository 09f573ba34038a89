SELECT DISTINCT ON (partner_id)
    user_id,
    partner_id,
    nullif(display_name, '') AS name,
    status_current,
    lead_id,
    nullif(note, '') AS note
FROM status_pair
JOIN partner USING (partner_id)
JOIN crm_lead USING (partner_id)
JOIN setting ON season IN (this_season, this_season - 1)
WHERE status_prev = 1 AND status_current IS DISTINCT FROM 1
ORDER BY updated_at DESC NULLS LAST, lead_id DESC
