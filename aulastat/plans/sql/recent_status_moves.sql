WITH sighting AS (
    SELECT partner_id, status, recorded_at
    FROM (
        SELECT lead_id, 1 AS status, recorded_at FROM sale WHERE category IS NOT NULL
        UNION ALL
        SELECT lead_id, 2, recorded_at FROM rival_adoption
    )
    JOIN school_lead USING (lead_id)
    JOIN setting ON season = this_season
),
course AS (
    SELECT
        partner_id,
        min(if(recorded_at > newest - INTERVAL 1440 HOUR, 3, status)) AS status_before,
        min(status) AS status
    FROM sighting, (SELECT max(recorded_at) AS newest FROM sighting)
    GROUP BY ALL
)
SELECT
    partner_id,
    display_name AS name,
    user_id,
    status_before,
    status AS status_current,
    min(recorded_at) AS moved_at
FROM course
JOIN sighting USING (partner_id, status)
JOIN partner USING (partner_id)
WHERE status <> status_before
GROUP BY ALL
