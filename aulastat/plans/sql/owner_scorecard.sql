WITH card AS (
    SELECT
        user_id,
        owner_name,
        count(partner_id) AS partners,
        count(status_current) AS worked,
        count(*) FILTER (status_prev = 1 AND status_current = 1) AS kept,
        count(*) FILTER (status_current = 1) - kept AS gained,
        count(*) FILTER (status_prev = 1) - kept AS lost
    FROM sales_user
    LEFT JOIN partner USING (user_id)
    LEFT JOIN status_pair USING (partner_id)
    GROUP BY user_id, owner_name
)
SELECT *, (rank() OVER (ORDER BY gained - lost DESC))::INT AS net_rank FROM card
