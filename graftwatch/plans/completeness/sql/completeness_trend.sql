-- uses: required_facts, entry_dates
WITH months AS (
    SELECT center, date_trunc('month', entered)::DATE AS month_start, count(*) AS n_facts,
        count(*) FILTER (missing) AS n_missing
    FROM required_facts JOIN entry_dates USING (recorded_on)
    WHERE entered IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, 100 * m.n_missing / m.n_facts AS missing_pct,
    max(100 * p.n_missing / p.n_facts) FILTER (p.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_pct,
    100 * sum(p.n_missing) / sum(p.n_facts) AS rolling_pct
FROM months m
JOIN months p
    ON p.center IS NOT DISTINCT FROM m.center AND p.month_start BETWEEN m.month_start - INTERVAL 2 MONTH
        AND m.month_start
GROUP BY ALL
