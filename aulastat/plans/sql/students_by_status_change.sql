SELECT
    region,
    status_prev,
    status_current,
    count(DISTINCT partner_id) AS partners,
    sum(students)::BIGINT AS students
FROM status_pair
JOIN school USING (partner_id)
LEFT JOIN enrolment USING (partner_id)
GROUP BY ALL
