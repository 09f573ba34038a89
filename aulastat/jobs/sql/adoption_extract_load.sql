SELECT
    own_adoption.*,
    partner_id,
    season,
    category.name AS category,
    count(*) AS deliveries,
    CASE
        WHEN crm_lead.lead_id IS NULL THEN 'unknown_lead'
        WHEN product.product_id IS NULL THEN 'unknown_product'
        WHEN category.name IS NULL THEN 'no_category'
        ELSE 'accepted'
    END AS verdict
FROM own_adoption
LEFT JOIN crm_lead USING (lead_id)
LEFT JOIN product USING (product_id)
LEFT JOIN category USING (category_id)
GROUP BY ALL
