SELECT
    *,
    CASE
        WHEN partner_id IS NULL THEN 'no_partner'
        WHEN partner_id NOT IN (SELECT partner_id FROM partner) THEN 'unknown_partner'
        WHEN season IS NULL THEN 'no_season'
        WHEN stage_id IN (SELECT stage_id FROM crm_stage) THEN 'accepted'
        ELSE 'unknown_stage'
    END AS verdict
FROM crm_lead
