WITH taken AS (
    SELECT partner_id, region, category
    FROM choice
    JOIN setting ON season = this_season
    JOIN school USING (partner_id)
),
candidate AS (
    SELECT partner_id, popular.*
    FROM (SELECT DISTINCT partner_id, region FROM taken) adopter
    JOIN (SELECT region, category, count(*) AS region_adopters FROM taken GROUP BY ALL) popular
        ON popular.region IS NOT DISTINCT FROM adopter.region
)
SELECT
    partner_id,
    (row_number() OVER (
        PARTITION BY partner_id ORDER BY region_adopters DESC, category
    ))::INT AS position,
    region,
    category,
    region_adopters
FROM candidate
ANTI JOIN taken USING (partner_id, category)
QUALIFY position <= 3
