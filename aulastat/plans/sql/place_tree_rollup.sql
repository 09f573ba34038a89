WITH RECURSIVE cover AS (
    SELECT place_id, place_id AS covered FROM place
    UNION
    SELECT cover.place_id, child.place_id FROM cover JOIN place child ON child.parent_id = covered
),
rooted AS (
    SELECT place_id, place_id AS root_id, 0 AS depth
    FROM place
    WHERE (parent_id IN (SELECT place_id FROM place)) IS NOT TRUE
    UNION ALL
    SELECT child.place_id, root_id, depth + 1
    FROM rooted
    JOIN place child ON child.parent_id = rooted.place_id
)
SELECT
    cover.place_id,
    root_id,
    depth,
    count(partner_id) AS partners,
    count(*) FILTER (status_current = 1) AS adopters
FROM cover
LEFT JOIN rooted ON rooted.place_id = cover.place_id
LEFT JOIN partner ON partner.place_id = covered
LEFT JOIN status_pair USING (partner_id)
GROUP BY ALL
