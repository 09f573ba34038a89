WITH line (report, region) AS (
    SELECT 'category_status_change', if(status_current > 0, region, NULL)
    FROM cell_pair JOIN school USING (partner_id)
    UNION ALL
    SELECT 'partner_status_change', if(status_current > 0, region, NULL)
    FROM status_pair JOIN school USING (partner_id)
    UNION ALL
    SELECT 'partner_season_flags_assigned', region
    FROM recent_standing JOIN school USING (partner_id) JOIN app_user USING (user_id)
    UNION ALL
    SELECT 'stage_report_by_region', unnest([region, region])
    FROM (SELECT DISTINCT region FROM stage_figure)
)
SELECT
    report,
    (SELECT this_season FROM setting) AS season,
    count(line.report) AS row_count,
    count(DISTINCT region) AS regions,
    row_count - count(region) AS rows_without_region
FROM unnest([
    'category_status_change', 'partner_status_change',
    'partner_season_flags_assigned', 'stage_report_by_region'
]) reports (report)
LEFT JOIN line USING (report)
GROUP BY report
