SELECT
    same_school.partner_id,
    min(other) AS cluster_id,
    count(*) AS cluster_size,
    min(status_current) AS cluster_status
FROM same_school
LEFT JOIN status_pair ON status_pair.partner_id = other
GROUP BY ALL
