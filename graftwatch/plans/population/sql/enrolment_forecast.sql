-- uses: enrolment_weekly_rate
WITH weeks AS (
    SELECT *, DATE '2022-04-03' + 7 * x::INT AS week_start
    FROM (
        SELECT center, coalesce(sum(n_new) FILTER (week_start <= '2024-03-24'), 0) AS so_far, unnest(range(156)) AS x
        FROM enrolment_weekly_rate
        GROUP BY center
    )
),
fitted AS (
    SELECT w.*,
        regr_slope(coalesce(n_new, 0), x) FILTER (x < 104) OVER (PARTITION BY w.center) AS slope,
        regr_intercept(coalesce(n_new, 0), x) FILTER (x < 104) OVER (PARTITION BY w.center) AS intercept
    FROM weeks w
    LEFT JOIN enrolment_weekly_rate r ON r.center IS NOT DISTINCT FROM w.center AND r.week_start = w.week_start
)
SELECT center, week_start, slope, greatest(intercept + slope * x, 0) AS forecast_new,
    so_far + sum(forecast_new) OVER (PARTITION BY center ORDER BY x) AS forecast_total
FROM fitted
WHERE x >= 104
