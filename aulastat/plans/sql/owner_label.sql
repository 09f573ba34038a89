SELECT partner_id, user_id, coalesce(owner_name, '(no asignado)') AS owner_name
FROM partner
LEFT JOIN sales_user USING (user_id)
