-- uses: required_facts, entry_dates
SELECT center, window_start, window_start + 28 AS window_end, count(*) AS n_facts,
    count(*) FILTER (missing) AS n_missing,
    100 * n_missing / n_facts AS missing_pct
FROM (
    SELECT center, missing, entry_week - unnest([0, 7, 14, 21]) AS window_start
    FROM required_facts JOIN entry_dates USING (recorded_on)
    WHERE entered IS NOT NULL
)
GROUP BY center, window_start
