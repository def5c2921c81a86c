-- uses: weekly_entries
SELECT *, sum(n) OVER (PARTITION BY center ORDER BY week_start NULLS LAST)::BIGINT AS cumulative
FROM (SELECT center, week_start, sum(n)::BIGINT AS n FROM weekly_entries GROUP BY ALL)
