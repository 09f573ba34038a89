SELECT season::INT AS season, partner_id, before.status AS status_prev, now.status AS status_current
FROM standing now
FULL JOIN (SELECT partner_id, season::BIGINT + 1 AS season, status FROM standing) before
    USING (partner_id, season)
WHERE season <= (SELECT this_season FROM setting)
