WITH debut AS (
    SELECT
        season = this_season AS is_current,
        make_timestamp(epoch_us(min(recorded_at)))::DATE - make_date(season, 1, 1) AS day_offset
    FROM sale
    JOIN school_lead USING (lead_id)
    JOIN setting ON season IN (this_season, this_season - 1)
    WHERE category IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY partner_id, season, this_season
)
SELECT
    day_offset::INT AS day_offset,
    count(*) FILTER (is_current) AS new_current,
    count(*) FILTER (NOT is_current) AS new_prev,
    (sum(new_current) OVER (ORDER BY day_offset))::BIGINT AS total_current,
    (sum(new_prev) OVER (ORDER BY day_offset))::BIGINT AS total_prev
FROM debut
GROUP BY day_offset
