WITH reach AS (
    SELECT
        region,
        product_id,
        product.name AS product_name,
        count(DISTINCT partner_id) FILTER (season = this_season) AS partners,
        count(DISTINCT partner_id) FILTER (season = this_season - 1) AS partners_prev
    FROM own_adoption
    JOIN product USING (product_id)
    JOIN crm_lead USING (lead_id)
    JOIN school USING (partner_id),
    setting
    GROUP BY ALL
)
SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY partners DESC, product_id))::INT AS position,
    * EXCLUDE (region)
FROM reach
WHERE partners > 0
QUALIFY position <= 10
