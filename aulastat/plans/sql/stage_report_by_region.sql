WITH figure AS (
    SELECT 'Matrículas' AS kind, region, heading, students AS amount, NULL AS absent
    FROM stage_figure
    UNION ALL
    SELECT 'Colegios', region, heading, schools, 0 FROM stage_figure
)
SELECT
    kind,
    region,
    coalesce(max(amount) FILTER (heading = 'proposal'), absent) AS proposal,
    coalesce(max(amount) FILTER (heading = 'negotiation'), absent) AS negotiation,
    coalesce(max(amount) FILTER (heading = 'qualification'), absent) AS qualification,
    coalesce(max(amount) FILTER (heading = 'no_info'), absent) AS no_info,
    coalesce(max(amount) FILTER (heading = 'total'), absent) AS total
FROM figure
GROUP BY kind, region, absent
