-- The schools with leads this season, with what samples and size quantiles are grouped by.
SELECT partner_id, region, status, sum(students)::BIGINT AS students
FROM recent_standing
JOIN school USING (partner_id)
LEFT JOIN enrolment USING (partner_id)
WHERE is_current
GROUP BY ALL
