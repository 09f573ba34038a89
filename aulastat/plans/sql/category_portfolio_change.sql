WITH held AS (
    SELECT
        partner_id,
        category,
        bool_or(season = this_season) AS now,
        bool_or(season < this_season) AS before
    FROM choice
    JOIN setting ON season IN (this_season, this_season - 1)
    GROUP BY ALL
)
SELECT
    partner_id,
    coalesce(list(category ORDER BY category) FILTER (now AND before), []) AS kept,
    coalesce(list(category ORDER BY category) FILTER (NOT before), []) AS gained,
    coalesce(list(category ORDER BY category) FILTER (NOT now), []) AS lost
FROM held
GROUP BY partner_id
