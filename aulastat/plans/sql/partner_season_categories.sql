SELECT
    display_name AS name,
    region,
    partner_id,
    adm_dep,
    season,
    coalesce(owner_name, '(no asignado)') AS owner_name,
    coalesce(list(category ORDER BY category) FILTER (category IS NOT NULL), []) AS categories,
    has_rival
FROM recent_standing
JOIN school USING (partner_id)
LEFT JOIN sales_user USING (user_id)
LEFT JOIN choice USING (partner_id, season)
GROUP BY ALL
