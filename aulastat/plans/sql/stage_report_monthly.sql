WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at))) AS month FROM lead_change
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
),
month_end AS (
    SELECT DISTINCT ON (month_start, lead_id) *
    FROM calendar
    JOIN dated ON month <= month_start
    ORDER BY changed_at DESC, change_id DESC
)
SELECT
    month_start,
    region,
    stage_id,
    count(DISTINCT partner_id) AS partners,
    sum(students)::BIGINT AS students
FROM month_end
JOIN setting ON season = this_season
JOIN head_count USING (partner_id)
SEMI JOIN crm_stage USING (stage_id)
WHERE op <> 'delete' AND stage_id IN (3, 4, 5, 15)
GROUP BY ALL
