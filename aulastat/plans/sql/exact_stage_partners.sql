SELECT
    season,
    region,
    count(DISTINCT partner_id) FILTER (stage_id = 4) AS proposal,
    count(DISTINCT partner_id) FILTER (stage_id = 5) AS negotiation,
    count(DISTINCT partner_id) FILTER (stage_id = 3) AS qualification,
    count(DISTINCT partner_id) FILTER (stage_id = 15) AS no_info,
    count(DISTINCT partner_id) FILTER (stage_id IN (3, 4, 5, 15)) AS total
FROM staged_count
WHERE season IS NOT NULL
GROUP BY ALL
