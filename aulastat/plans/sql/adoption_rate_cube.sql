SELECT
    season,
    level,
    if(level IN ('region_dep', 'region'), region, NULL) AS region,
    if(level IN ('region_dep', 'dep'), adm_dep, NULL) AS adm_dep,
    count(*) AS partners,
    count(*) FILTER (status = 1) AS adopted,
    count(*) FILTER (status < 3) AS informed,
    avg(has_adoption) AS adoption_rate,
    avg(has_info) AS info_rate
FROM recent_standing
JOIN school USING (partner_id),
unnest(['region_dep', 'region', 'dep', 'all']) levels (level)
GROUP BY ALL
