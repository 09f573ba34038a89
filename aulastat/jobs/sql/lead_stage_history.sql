WITH step AS (
    SELECT
        *,
        row_number() OVER course AS number,
        lead(changed_at) OVER course AS next_at,
        number - row_number() OVER (
            PARTITION BY lead_id, op = 'delete', stage_id ORDER BY changed_at, change_id
        ) AS island
    FROM (SELECT DISTINCT * FROM lead_change)
    WINDOW course AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
)
SELECT
    lead_id,
    (row_number() OVER (PARTITION BY lead_id ORDER BY min(number)))::INT AS spell,
    stage_id,
    min(changed_at) AS valid_from,
    last(next_at ORDER BY number) AS valid_to,
    count(*) AS changes
FROM step
WHERE op <> 'delete'
GROUP BY lead_id, stage_id, island
