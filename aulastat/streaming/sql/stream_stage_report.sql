SELECT region, stage_id, count(DISTINCT partner_id) AS partners, sum(students)::BIGINT AS students
FROM last_change
JOIN setting ON season = this_season
JOIN head_count USING (partner_id)
SEMI JOIN crm_stage USING (stage_id)
WHERE op <> 'delete' AND stage_id IN (3, 4, 5, 15)
GROUP BY ALL
