WITH passing AS (
    SELECT DISTINCT partner_id, season, unnest([
        'none',
        if(category IN ('Lenguaje', 'Reader''s Corner'), 'list', NULL),
        if(starts_with(category, 'Ciencias'), 'prefix', NULL),
        if(contains(category, '100%'), 'escaped', NULL),
        if(category IN ('Física', 'Música', 'Artes') AND category LIKE '__sica', 'both', NULL),
        if(category = 'Latín', 'absent', NULL)
    ]) AS preset
    FROM choice
),
line AS (
    SELECT preset, unnest([this_season, this_season - 1]) AS season
    FROM setting, unnest(['none', 'list', 'prefix', 'escaped', 'both', 'absent']) presets (preset)
)
SELECT
    preset,
    season,
    count(passing.partner_id) AS adopted,
    count(*) FILTER (passing.partner_id IS NULL AND has_rival = 1) AS not_adopted,
    count(*) FILTER (passing.partner_id IS NULL AND has_rival = 0) AS no_info
FROM line
LEFT JOIN standing USING (season)
LEFT JOIN passing USING (partner_id, season, preset)
GROUP BY preset, season
