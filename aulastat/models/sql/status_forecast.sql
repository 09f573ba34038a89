WITH RECURSIVE course AS (
    SELECT partner_id, [adm_dep] AS kind, back, coalesce(status, 0) AS state
    FROM (
        SELECT partner_id, adm_dep, back, this_season - back AS season
        FROM partner, setting, range(6) steps (back)
    )
    LEFT JOIN standing USING (partner_id, season)
),
observed AS (
    SELECT before.kind, before.state AS origin, now.state AS target
    FROM course before
    JOIN course now ON now.partner_id = before.partner_id AND now.back = before.back - 1
),
rate AS (
    SELECT
        kind,
        origin,
        state,
        coalesce(avg((target = state)::INT), (origin = state)::INT) AS share
    FROM (SELECT * FROM (SELECT DISTINCT kind FROM course), range(4) a (origin), range(4) b (state))
    LEFT JOIN observed USING (kind, origin)
    GROUP BY kind, origin, state
),
outlook AS (
    SELECT kind, 0 AS seasons_ahead, state, count(*)::DOUBLE AS expected_partners
    FROM course
    WHERE back = 0
    GROUP BY kind, state
    UNION ALL
    SELECT rate.kind, seasons_ahead + 1, rate.state, sum(expected_partners * share)
    FROM outlook
    JOIN rate ON rate.kind = outlook.kind AND origin = outlook.state
    WHERE seasons_ahead < 5
    GROUP BY ALL
)
SELECT kind[1] AS adm_dep, seasons_ahead, state, expected_partners
FROM outlook
WHERE seasons_ahead > 0
