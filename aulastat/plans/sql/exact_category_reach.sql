SELECT
    category,
    line.season,
    count(DISTINCT partner_id) FILTER (choice.season = line.season) AS reach_season,
    count(DISTINCT partner_id) FILTER (choice.season >= line.season::BIGINT - 2) AS reach_three,
    count(DISTINCT partner_id) AS reach_to_date
FROM (SELECT DISTINCT category, season FROM choice) line
JOIN choice USING (category)
WHERE choice.season <= line.season
GROUP BY ALL
