SELECT status_prev, status_current, status_change, count(*) AS partners
FROM status_pair
JOIN wording ON before = coalesce(status_prev, 0) AND now = coalesce(status_current, 0)
GROUP BY ALL
