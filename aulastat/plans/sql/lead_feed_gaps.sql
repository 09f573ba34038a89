SELECT
    lead_id,
    updated_at,
    change_id,
    changed_at,
    if(stored.partner_id IS DISTINCT FROM fed.partner_id, ['partner_id'], [])
    || if(stored.season IS DISTINCT FROM fed.season, ['season'], [])
    || if(stored.stage_id IS DISTINCT FROM fed.stage_id, ['stage_id'], []) AS differs_in,
    if(change_id IS NULL, 'never_delivered', 'values_differ') AS reason
FROM crm_lead stored
LEFT JOIN last_change fed USING (lead_id)
WHERE updated_at >= changed_at AND len(differs_in) > 0
    OR change_id IS NULL
    AND updated_at >= (SELECT min(changed_at) FROM lead_change)
    AND updated_at <= (SELECT max(changed_at) FROM lead_change)
