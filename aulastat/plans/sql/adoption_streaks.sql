WITH past AS (
    SELECT * FROM choice JOIN setting ON season <= this_season
),
opening AS (
    SELECT partner_id, category, season FROM past
    EXCEPT
    SELECT partner_id, category, season::BIGINT + 1 FROM past
),
closing AS (
    SELECT partner_id, category, season FROM past
    EXCEPT
    SELECT partner_id, category, season::BIGINT - 1 FROM past
),
run AS (
    SELECT
        partner_id,
        category,
        opening.season::INT AS first_season,
        min(closing.season)::INT AS last_season
    FROM opening
    JOIN closing USING (partner_id, category)
    WHERE closing.season >= opening.season
    GROUP BY ALL
)
SELECT
    run.*,
    last_season - first_season + 1 AS seasons,
    CASE
        WHEN last_season = (SELECT this_season FROM setting) THEN 'running'
        WHEN has_rival IS NULL THEN 'no_lead'
        ELSE if(has_rival = 1, 'rival', 'no_info')
    END AS ending
FROM run
LEFT JOIN standing ON standing.partner_id = run.partner_id AND standing.season = last_season + 1
