SELECT region, stage_id, count(DISTINCT partner_id) AS partners, sum(students)::BIGINT AS students
FROM (
    SELECT DISTINCT ON (partner_id) partner_id, stage_id
    FROM crm_lead
    JOIN setting ON season = this_season
    SEMI JOIN crm_stage USING (stage_id)
    WHERE stage_id IN (3, 4, 5, 15)
    ORDER BY list_position([5, 4, 3, 15], stage_id)
)
JOIN head_count USING (partner_id)
GROUP BY ALL
