SELECT
    region,
    max(students) FILTER (heading = 'proposal') AS proposal,
    max(students) FILTER (heading = 'negotiation') AS negotiation,
    max(students) FILTER (heading = 'qualification') AS qualification,
    max(students) FILTER (heading = 'no_info') AS no_info,
    max(students) FILTER (heading = 'total') AS total
FROM stage_figure
GROUP BY region
