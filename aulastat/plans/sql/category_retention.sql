WITH history AS (
    SELECT partner_id, category, list(season::BIGINT) AS seasons FROM choice GROUP BY ALL
),
occasion AS (
    SELECT DISTINCT partner_id, category, unnest([season, season::BIGINT + 1]) AS season FROM choice
)
SELECT
    category,
    season::INT AS season,
    count(*) FILTER (season IN seasons AND (season - 1) IN seasons) AS kept,
    count(*) FILTER ((season - 1) NOT IN seasons AND season > list_min(seasons)) AS won_back,
    count(*) FILTER (season = list_min(seasons)) AS first_time,
    count(*) FILTER (season NOT IN seasons) AS lost,
    kept / nullif(kept + lost, 0) AS retention
FROM occasion
JOIN history USING (partner_id, category)
JOIN setting ON season <= this_season
GROUP BY category, season
