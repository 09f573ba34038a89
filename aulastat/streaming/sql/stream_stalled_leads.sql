SELECT
    change_id,
    lead_id,
    stage_id,
    changed_at AS quiet_since,
    lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS resumed_at
FROM (SELECT DISTINCT * FROM lead_change)
QUALIFY op <> 'delete'
    AND stage_id IN (3, 4, 5, 15)
    AND epoch_us(coalesce(resumed_at, max(changed_at) OVER ())) - epoch_us(changed_at)
        > 720 * 3_600_000_000
