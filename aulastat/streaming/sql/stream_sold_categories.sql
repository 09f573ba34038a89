SELECT
    category,
    count(*) AS adoptions,
    count(DISTINCT partner_id) AS partners,
    min(recorded_at) AS first_at,
    max(recorded_at) AS last_at
FROM sale
JOIN crm_lead USING (lead_id)
JOIN setting ON season = this_season
GROUP BY category
