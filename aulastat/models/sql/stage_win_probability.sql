-- Follows the walks for 5,000 steps, after which the chances no longer move.
WITH RECURSIVE route AS (
    SELECT stage_id, onward, count(*) AS moves
    FROM (
        SELECT
            stage_id,
            lead(stage_id) OVER (PARTITION BY lead_id ORDER BY changed_at, change_id) AS onward
        FROM (SELECT DISTINCT * FROM lead_change WHERE op <> 'delete')
        SEMI JOIN crm_stage USING (stage_id)
    )
    WHERE onward <> stage_id
    GROUP BY ALL
),
walk AS (
    SELECT 0 AS steps, stage_id, 0::DOUBLE AS chance FROM crm_stage
    UNION ALL
    SELECT
        steps + 1,
        crm_stage.stage_id,
        CASE outcome
            WHEN 'won' THEN 1
            WHEN 'lost' THEN 0
            ELSE coalesce(sum(moves * chance) / sum(moves), 0)
        END
    FROM crm_stage
    LEFT JOIN route ON route.stage_id = crm_stage.stage_id
    JOIN walk ON walk.stage_id = coalesce(onward, crm_stage.stage_id)
    WHERE steps < 5000
    GROUP BY steps, crm_stage.stage_id, outcome
),
volume AS (
    SELECT
        stage_id,
        (SELECT coalesce(sum(moves), 0)::BIGINT FROM route WHERE stage_id = walk.stage_id) AS moves,
        chance AS win_probability,
        (
            SELECT count(*) FROM crm_lead JOIN setting ON season = this_season
            WHERE stage_id = walk.stage_id
        ) AS leads
    FROM walk
    WHERE steps = 5000
)
SELECT *, leads * win_probability AS expected_wins FROM volume
