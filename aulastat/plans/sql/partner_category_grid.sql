SELECT
    partner_id,
    season,
    category,
    (status = 1)::INT AS has_adoption,
    (status < 3)::INT AS has_info
FROM cell
