SELECT
    partner_id,
    head_count.region_id,
    head_count.region AS reported_region,
    school.region_id AS address_region_id,
    school.region AS address_region,
    sum(students)::BIGINT AS students
FROM head_count
JOIN school USING (partner_id)
WHERE head_count.region_id IS DISTINCT FROM school.region_id
GROUP BY ALL
