SELECT
    if(now > 0, display_name, NULL) AS name,
    if(now > 0, region, NULL) AS region,
    if(now > 0, category, NULL) AS category,
    if(now > 0, partner_id, NULL) AS partner_id,
    status_current,
    status_prev,
    if((before, now) = (3, 2), 'De sin info a con info', status_change) AS status_change
FROM cell_pair
JOIN school USING (partner_id)
JOIN wording ON before = coalesce(status_prev, 0) AND now = coalesce(status_current, 0)
