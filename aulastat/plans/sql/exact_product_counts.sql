SELECT
    season,
    product_id,
    count(DISTINCT adoption_id) AS adoptions,
    (sum(adoptions) OVER (PARTITION BY season))::BIGINT AS season_adoptions
FROM own_adoption
JOIN crm_lead USING (lead_id)
WHERE season IS NOT NULL AND product_id IS NOT NULL
GROUP BY season, product_id
