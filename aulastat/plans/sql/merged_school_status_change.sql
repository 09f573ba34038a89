WITH merged AS (
    SELECT
        same_school.partner_id,
        min(status_current) AS status_current,
        min(status_prev) AS status_prev
    FROM same_school
    LEFT JOIN status_pair ON status_pair.partner_id = other
    GROUP BY ALL
    HAVING min(other) = same_school.partner_id
)
SELECT
    display_name AS name,
    region,
    if(now > 0, coalesce(owner_name, '(no asignado)'), NULL) AS owner_name,
    school.partner_id,
    adm_dep,
    status_current,
    status_prev,
    status_change
FROM merged
JOIN wording ON before = coalesce(status_prev, 0) AND now = coalesce(status_current, 0)
LEFT JOIN school ON school.partner_id = if(now > 0, merged.partner_id, NULL)
LEFT JOIN sales_user USING (user_id)
