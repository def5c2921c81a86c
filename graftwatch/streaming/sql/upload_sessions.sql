WITH pauses AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY export_dir ORDER BY arrived_at) + INTERVAL 60 MINUTE
        AS after_pause
    FROM export_files
)
SELECT export_dir, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS n_files,
    count(*) - count(header_text) AS n_empty
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY export_dir ORDER BY arrived_at) AS session_no
    FROM pauses)
GROUP BY export_dir, session_no
