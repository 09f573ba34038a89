WITH named AS (
    SELECT partner_id, category, strip_accents(lower(trim(category, ' '))) AS subject
    FROM choice
    JOIN setting ON season = this_season
),
divided AS (
    SELECT subject, count(DISTINCT partner_id) AS subject_partners
    FROM named
    GROUP BY subject
    HAVING count(DISTINCT category) > 1
)
SELECT subject, category, count(*) AS partners, subject_partners
FROM named
JOIN divided USING (subject)
GROUP BY ALL
