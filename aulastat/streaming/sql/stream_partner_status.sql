WITH sighting AS (
    SELECT lead_id, 1 AS status, recorded_at FROM sale WHERE category IS NOT NULL
    UNION ALL
    SELECT lead_id, 2, recorded_at FROM rival_adoption
)
SELECT partner_id, season, status, min(recorded_at) AS status_since
FROM recent_standing
LEFT JOIN (SELECT * FROM sighting JOIN crm_lead USING (lead_id)) USING (partner_id, season, status)
GROUP BY ALL
