SELECT DISTINCT partner_id, product_id, season = this_season AS is_current
FROM own_adoption
SEMI JOIN product USING (product_id)
JOIN school_lead USING (lead_id)
JOIN setting ON season <= this_season
