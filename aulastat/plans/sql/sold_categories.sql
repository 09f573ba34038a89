SELECT category, count(DISTINCT lead_id) AS leads, count(DISTINCT product_id) AS products
FROM sale
JOIN crm_lead USING (lead_id)
JOIN setting ON season = this_season
GROUP BY category
