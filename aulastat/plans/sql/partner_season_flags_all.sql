SELECT
    display_name AS name,
    region,
    partner_id,
    adm_dep,
    season,
    coalesce(owner_name, '(no asignado)') AS owner_name,
    has_adoption,
    has_info
FROM recent_standing
JOIN school USING (partner_id)
LEFT JOIN sales_user USING (user_id)
