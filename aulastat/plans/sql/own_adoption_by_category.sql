SELECT
    partner_id,
    season,
    category,
    count(DISTINCT product_id) AS products,
    sum(copies)::BIGINT AS copies
FROM sale
JOIN school_lead USING (lead_id)
WHERE season IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
