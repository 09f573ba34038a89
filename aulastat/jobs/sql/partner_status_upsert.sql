WITH renewed AS (
    SELECT
        partner_id,
        season,
        min(CASE
            WHEN lead_id IN (SELECT lead_id FROM sale WHERE category IS NOT NULL) THEN 1
            WHEN lead_id IN (SELECT lead_id FROM rival_adoption) THEN 2
            ELSE 3
        END) AS status
    FROM merged_lead
    SEMI JOIN partner USING (partner_id)
    WHERE season IS NOT NULL
    GROUP BY partner_id, season
)
SELECT
    partner_id,
    season,
    standing.status AS status_before,
    renewed.status AS status_after,
    if(status_before IS NULL, 'insert', if(status_after IS NULL, 'delete', 'update')) AS action
FROM standing
FULL JOIN renewed USING (partner_id, season)
WHERE status_before IS DISTINCT FROM status_after
