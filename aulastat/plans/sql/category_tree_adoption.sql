WITH RECURSIVE cover AS (
    SELECT category_id, category_id AS covered FROM category
    UNION
    SELECT cover.category_id, child.category_id
    FROM cover
    JOIN category child ON child.parent_id = covered
),
buyer AS (
    SELECT DISTINCT cover.category_id, partner_id, season = this_season AS is_current
    FROM cover
    JOIN sale ON sale.category_id = covered
    JOIN school_lead USING (lead_id)
    JOIN setting ON season IN (this_season, this_season - 1)
)
SELECT
    category_id,
    name,
    count(*) FILTER (is_current) AS partners_current,
    count(*) FILTER (NOT is_current) AS partners_prev,
    count(partner_id) - count(DISTINCT partner_id) AS partners_both
FROM category
LEFT JOIN buyer USING (category_id)
GROUP BY ALL
