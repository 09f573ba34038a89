WITH event (source, source_id, lead_id, recorded_at) AS (
    SELECT 'own', adoption_id, lead_id, recorded_at FROM own_adoption
    UNION
    SELECT 'rival', rival_id, lead_id, recorded_at FROM rival_adoption
)
SELECT DISTINCT ON (source, source_id)
    event.*,
    if(op IS NULL, 'unknown', if(op = 'delete', 'deleted', 'known')) AS state,
    change_id,
    if(op <> 'delete', partner_id, NULL) AS partner_id,
    if(op <> 'delete', season, NULL) AS season,
    if(op <> 'delete', stage_id, NULL) AS stage_id
FROM event
LEFT JOIN lead_change ON lead_change.lead_id = event.lead_id AND changed_at <= recorded_at
ORDER BY changed_at DESC, change_id DESC
