SELECT partner_id, (status_current IS DISTINCT FROM 1)::INT AS lost
FROM status_pair
WHERE status_prev = 1
