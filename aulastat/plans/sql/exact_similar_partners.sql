WITH holding AS (
    SELECT *, count(*) OVER (PARTITION BY partner_id) AS products
    FROM (
        SELECT DISTINCT partner_id, product_id
        FROM own_adoption
        JOIN school_lead USING (lead_id)
        SEMI JOIN product USING (product_id)
    )
    QUALIFY products >= 5
)
SELECT
    a.partner_id AS partner_a,
    b.partner_id AS partner_b,
    count(*) AS shared_products,
    count(*) / (a.products + b.products - count(*)) AS similarity
FROM holding a
JOIN holding b ON a.product_id = b.product_id AND a.partner_id < b.partner_id
GROUP BY a.partner_id, b.partner_id, a.products, b.products
HAVING 5 * count(*) >= 3 * (a.products + b.products - count(*))
