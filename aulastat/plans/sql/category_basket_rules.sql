WITH side AS (
    SELECT partner_id, season, [category] AS antecedent FROM choice
    UNION ALL
    SELECT partner_id, season, [a.category, b.category]
    FROM choice a
    JOIN choice b USING (partner_id, season)
    WHERE a.category < b.category
),
total AS (
    SELECT count(DISTINCT (partner_id, season)) AS all_baskets FROM choice
),
candidate AS (
    SELECT antecedent, category AS consequent, count(*) AS baskets
    FROM side
    JOIN choice USING (partner_id, season)
    WHERE NOT list_contains(antecedent, category)
    GROUP BY ALL
)
SELECT
    candidate.*,
    baskets / with_antecedent AS confidence,
    confidence / (with_consequent / all_baskets) AS lift
FROM candidate
JOIN (SELECT antecedent, count(*) AS with_antecedent FROM side GROUP BY ALL) USING (antecedent)
JOIN (SELECT category AS consequent, count(*) AS with_consequent FROM choice GROUP BY ALL)
    USING (consequent)
JOIN total ON 200 * baskets >= all_baskets
WHERE 4 * baskets >= with_antecedent
