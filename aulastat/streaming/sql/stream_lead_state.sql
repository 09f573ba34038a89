SELECT lead_id, partner_id, season, stage_id, changed_at, change_id
FROM last_change
WHERE op <> 'delete'
