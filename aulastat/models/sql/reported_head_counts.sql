SELECT partner_id, grade, avg(students) FILTER (students >= 0) AS reported
FROM enrolment
SEMI JOIN partner USING (partner_id)
WHERE grade IS NOT NULL
GROUP BY ALL
