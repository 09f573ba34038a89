WITH adopting AS (
    SELECT partner_id, season FROM standing JOIN setting ON season <= this_season WHERE status = 1
),
member AS (
    SELECT partner_id, min(season) AS cohort, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM adopting
    GROUP BY partner_id
)
SELECT cohort, season, cohort_size, count(*) AS adopters, adopters / cohort_size AS share
FROM adopting
JOIN member USING (partner_id)
GROUP BY cohort, season, cohort_size
