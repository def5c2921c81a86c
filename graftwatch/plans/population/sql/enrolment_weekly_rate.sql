-- uses: entry_dates
WITH starts AS (
    SELECT center, min(entry_week) AS week_start
    FROM form_facts JOIN entry_dates USING (recorded_on)
    WHERE contains(file_path, 'General') AND entered IS NOT NULL
    GROUP BY patient_id, center, organ
),
weeks AS (
    SELECT center, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM starts
    GROUP BY center
),
counted AS (
    SELECT w.center, w.week_start, count(s.week_start) AS n_new
    FROM weeks w
    LEFT JOIN starts s ON s.center IS NOT DISTINCT FROM w.center AND s.week_start = w.week_start
    GROUP BY ALL
)
SELECT *, sum(n_new) OVER (PARTITION BY center ORDER BY week_start)::BIGINT AS cumulative,
    avg(n_new) OVER (PARTITION BY center ORDER BY week_start ROWS 3 PRECEDING) AS mean_4_weeks
FROM counted
