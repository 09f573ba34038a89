SELECT
    lead_id,
    partner_id,
    stage_id,
    outcome,
    CASE
        WHEN lead_id IN (SELECT lead_id FROM sale WHERE category IS NOT NULL) THEN 1
        WHEN lead_id IN (SELECT lead_id FROM rival_adoption) THEN 2
        ELSE 3
    END AS status
FROM crm_lead
JOIN crm_stage USING (stage_id)
JOIN setting ON season = this_season
WHERE (outcome = 'won' AND status > 1) OR (outcome = 'lost' AND status = 1)
