WITH entry AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM lead_change WHERE op <> 'delete' AND stage_id IS NOT NULL)
    QUALIFY stage_id IS DISTINCT FROM
        lag(stage_id) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id)
),
stay AS (
    SELECT
        lead_id,
        stage_id AS from_stage,
        lead(stage_id) OVER course AS to_stage,
        (epoch_us(lead(changed_at) OVER course) - epoch_us(changed_at)) / 86400e6 AS days
    FROM entry
    WINDOW course AS (PARTITION BY lead_id ORDER BY changed_at, change_id)
)
SELECT
    from_stage,
    to_stage,
    count(*) AS moves,
    count(DISTINCT lead_id) AS leads,
    avg(days) AS mean_days,
    median(days) AS median_days
FROM stay
WHERE to_stage IS NOT NULL
GROUP BY ALL
