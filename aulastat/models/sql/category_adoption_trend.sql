WITH observed AS (
    SELECT region, category, season - this_season AS ahead, count(*) AS adopters
    FROM choice
    JOIN school USING (partner_id)
    JOIN setting ON season BETWEEN this_season - 4 AND this_season
    GROUP BY ALL
),
point AS (
    SELECT region, category, x, sum(if(ahead = x, adopters, 0))::BIGINT AS y
    FROM observed, generate_series(-4, 0) axis (x)
    GROUP BY ALL
)
SELECT
    region,
    category,
    arg_max(y, x) AS adopters,
    regr_slope(y, x)::DECIMAL(18, 1)::DOUBLE AS slope,
    (regr_intercept(y, x) + regr_slope(y, x))::DECIMAL(18, 1)::DOUBLE AS forecast
FROM point
GROUP BY ALL
