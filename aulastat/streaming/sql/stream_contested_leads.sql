SELECT
    lead_id,
    count(DISTINCT (adoption_id, rival_id)) AS matches,
    min(greatest(own.recorded_at, rival.recorded_at)) AS contested_at
FROM own_adoption own
JOIN rival_adoption rival USING (lead_id)
WHERE abs(epoch_us(own.recorded_at) - epoch_us(rival.recorded_at)) <= 168 * 3_600_000_000
GROUP BY lead_id
