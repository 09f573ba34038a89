SELECT partner_id, category, count(*) AS adoptions
FROM sale
JOIN school_lead USING (lead_id)
WHERE category IS NOT NULL
GROUP BY ALL
