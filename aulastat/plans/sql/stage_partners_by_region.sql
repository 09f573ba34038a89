SELECT
    region,
    max(if(heading = 'proposal', schools, 0)) AS proposal,
    max(if(heading = 'negotiation', schools, 0)) AS negotiation,
    max(if(heading = 'qualification', schools, 0)) AS qualification,
    max(if(heading = 'no_info', schools, 0)) AS no_info,
    max(if(heading = 'total', schools, 0)) AS total
FROM stage_figure
GROUP BY region
