SELECT
    user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY students DESC NULLS LAST, partner_id
    ))::INT AS position,
    partner_id,
    display_name AS name,
    students,
    status_prev
FROM status_pair
JOIN partner USING (partner_id)
LEFT JOIN (SELECT partner_id, sum(students)::BIGINT AS students FROM enrolment GROUP BY ALL)
    USING (partner_id)
WHERE status_current = 3
QUALIFY position <= 10
