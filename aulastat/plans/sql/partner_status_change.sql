SELECT
    if(now > 0, display_name, NULL) AS name,
    if(now > 0, region, NULL) AS region,
    if(now > 0, coalesce(owner_name, '(no asignado)'), NULL) AS owner_name,
    if(now > 0, partner_id, NULL) AS partner_id,
    if(now > 0, adm_dep, NULL) AS adm_dep,
    status_current,
    status_prev,
    status_change
FROM status_pair
JOIN school USING (partner_id)
LEFT JOIN sales_user USING (user_id)
JOIN wording ON before = coalesce(status_prev, 0) AND now = coalesce(status_current, 0)
