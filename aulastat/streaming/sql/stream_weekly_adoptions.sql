SELECT
    date_trunc('week', make_timestamp(epoch_us(recorded_at)))::DATE AS week_start,
    region,
    count(*) AS adoptions,
    sum(copies)::BIGINT AS copies
FROM (SELECT DISTINCT * FROM own_adoption WHERE recorded_at IS NOT NULL)
LEFT JOIN crm_lead USING (lead_id)
LEFT JOIN school USING (partner_id)
GROUP BY ALL
