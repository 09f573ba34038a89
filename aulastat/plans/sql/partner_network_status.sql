WITH RECURSIVE above AS (
    SELECT partner_id, parent_id AS ancestor FROM partner
    UNION
    SELECT above.partner_id, parent.parent_id
    FROM above
    JOIN partner parent ON parent.partner_id = ancestor
),
head AS (
    SELECT partner_id
    FROM partner
    WHERE (parent_id IN (SELECT partner_id FROM partner)) IS NOT TRUE
        OR partner_id IN (
            SELECT partner_id FROM above GROUP BY partner_id HAVING min(ancestor) = partner_id
        )
),
member AS (
    SELECT partner_id, partner_id AS head_id, 0 AS depth FROM head
    UNION ALL
    SELECT child.partner_id, head_id, depth + 1
    FROM member
    JOIN partner child ON child.parent_id = member.partner_id AND child.partner_id <> head_id
)
SELECT
    member.*,
    count(*) OVER network AS network_partners,
    count(*) FILTER (status_current = 1) OVER network AS network_adopters
FROM member
LEFT JOIN status_pair USING (partner_id)
WINDOW network AS (PARTITION BY head_id)
