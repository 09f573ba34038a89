SELECT display_name AS name, region, partner_id, adm_dep, season, owner_name, has_adoption, has_info
FROM recent_standing
JOIN school USING (partner_id)
JOIN sales_user USING (user_id)
