SELECT
    region,
    nullif(lower(trim(publisher, ' ')), '') AS publisher,
    count(DISTINCT partner_id) AS partners,
    count(DISTINCT partner_id) FILTER (status_current = 1) AS shared,
    count(DISTINCT partner_id) FILTER (status_prev = 1 AND status_current = 2) AS taken
FROM rival_adoption
JOIN crm_lead USING (lead_id)
JOIN setting ON season = this_season
JOIN school USING (partner_id)
JOIN status_pair USING (partner_id)
GROUP BY ALL
