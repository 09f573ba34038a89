SELECT
    category,
    status_prev,
    status_current,
    count(*) AS partners,
    count(*) / sum(count(*)) OVER (PARTITION BY category, status_prev) AS share
FROM cell_pair
WHERE category IS NOT NULL
GROUP BY category, status_prev, status_current
